-- uses: court_files, court_file_rows
WITH offers AS (
    SELECT DISTINCT file_name, modified_at, try_cast(id AS BIGINT) AS row_id
    FROM court_file_rows JOIN court_files USING (file_name)
    WHERE regexp_full_match(id, ' *[+-]?\d+ *') AND row_id IS NOT NULL AND coalesce(cjis, '') = ''
      AND NOT regexp_matches(upper(coalesce(court_system, '')), 'CRIMINAL|FAMILY|TRAFFIC|PROBATE')
), turns AS (
    SELECT file_name, row_number() OVER (PARTITION BY row_id ORDER BY modified_at, file_name) AS turn FROM offers
)
SELECT file_name, if(is_good, 'completed', 'failed') AS load_status, if(is_good, records, 0) AS rows_loaded,
       count(turn) AS offered_cases, count(*) FILTER (turn = 1) AS new_cases
FROM court_files LEFT JOIN turns USING (file_name)
GROUP BY ALL
