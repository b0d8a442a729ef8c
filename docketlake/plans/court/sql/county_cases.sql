-- uses: curate_cases
SELECT * FROM curate_cases WHERE contains(court, 'County')
