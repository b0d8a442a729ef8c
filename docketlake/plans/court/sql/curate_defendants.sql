-- uses: curated_parties
SELECT * EXCLUDE (side) FROM curated_parties WHERE side = 'defendant'
