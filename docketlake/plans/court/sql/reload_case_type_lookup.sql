-- uses: csv_records
WITH sheet AS (
    SELECT [nullif(f, 'NA') FOR f IN fields] AS v FROM csv_records WHERE file_name = 'case_types.csv' AND record_number > 0
), verdict AS (
    SELECT EXISTS (FROM csv_records WHERE file_name = 'case_types.csv' AND quotes_close)
           AND count(*) = count(DISTINCT (v[2], v[3])) FILTER (
               len(v) = 7 AND v[2] IS NOT NULL AND v[3] IS NOT NULL
               AND (v[1] IS NULL OR regexp_full_match(v[1], ' *[+-]?\d+ *') AND try_cast(v[1] AS INTEGER) IS NOT NULL)
           ) AS is_valid
    FROM sheet
)
SELECT try_cast(v[1] AS INTEGER) AS case_count, v[2] AS case_type, v[3] AS subtype, v[4] AS notes,
       v[5] AS col5, v[6] AS col6, v[7] AS col7
FROM sheet WHERE (FROM verdict)
UNION ALL
SELECT case_count, case_type, subtype, notes, col5, col6, col7 FROM case_types WHERE NOT (FROM verdict)
