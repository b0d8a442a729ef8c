-- uses: typed_rows, offered_cases, unpack_parties
WITH stored AS (
    SELECT 'case' AS what, arg_min(load_id, source_id) AS load_id FROM offered_cases GROUP BY row_id
    UNION ALL
    SELECT side, load_id FROM typed_rows JOIN unpack_parties USING (source_id) WHERE row_id IN (SELECT row_id FROM offered_cases)
)
SELECT load_id, load_status AS previous_status, count(*) FILTER (what = 'case') AS cases,
       count(*) FILTER (what = 'defendant') AS defendants, count(*) FILTER (what = 'plaintiff') AS plaintiffs
FROM file_load_metadata LEFT JOIN stored USING (load_id)
GROUP BY ALL
