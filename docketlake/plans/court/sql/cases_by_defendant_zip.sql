-- uses: curate_cases, curate_defendants
SELECT CASE WHEN regexp_full_match(zip, '\d{5}(-\d{4})?') THEN zip[:5] END AS zip5, count(DISTINCT row_id) AS cases,
       count(DISTINCT row_id) FILTER (category = 'DEBT') AS debt_cases,
       count(DISTINCT row_id) FILTER (category = 'EVICTION') AS eviction_cases
FROM curate_cases JOIN curate_defendants USING (row_id)
GROUP BY ALL
