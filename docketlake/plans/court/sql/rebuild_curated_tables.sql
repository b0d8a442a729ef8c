-- uses: curate_cases, curated_parties
WITH ids AS (SELECT 'case' AS side, row_id FROM curate_cases UNION ALL SELECT side, row_id FROM curated_parties)
SELECT table_name, count(ids.side) AS row_count, count(DISTINCT row_id) AS unique_cases
FROM (VALUES ('case', 'Cases'), ('defendant', 'Defendants'), ('plaintiff', 'Plaintiffs')) t(side, table_name)
LEFT JOIN ids ON ids.side = t.side
GROUP BY table_name
