-- uses: process_loads_all, process_load_parties, curate_cases, curated_parties
WITH old AS (
    SELECT row_id, coalesce(nullif(COLUMNS(* EXCLUDE (row_id, source_id, run))::VARCHAR, 'NA'), '') FROM process_loads_all
), new AS (
    SELECT row_id, row_number() OVER () AS copy, coalesce(nullif(COLUMNS(* EXCLUDE (row_id))::VARCHAR, 'NA'), '')
    FROM curate_cases WHERE row_id IS NOT NULL
), changes AS (
    SELECT row_id, count(DISTINCT copy) AS changed_rows, list_sort(list(DISTINCT field)) AS fields
    FROM (UNPIVOT new ON COLUMNS(* EXCLUDE (row_id, copy)) INTO NAME field VALUE now)
    JOIN (UNPIVOT old ON COLUMNS(* EXCLUDE (row_id)) INTO NAME field VALUE was) USING (row_id, field)
    WHERE now <> was GROUP BY row_id
), counts AS (
    SELECT row_id, count(*) FILTER (what = 'old') AS old_rows, count(*) FILTER (what = 'final') AS final_rows,
           count(*) FILTER (what = 'old defendant') AS old_defendants, count(*) FILTER (what = 'old plaintiff') AS old_plaintiffs,
           count(*) FILTER (what = 'defendant') AS final_defendants, count(*) FILTER (what = 'plaintiff') AS final_plaintiffs
    FROM (SELECT row_id, 'old' AS what FROM old UNION ALL SELECT row_id, 'final' FROM new
          UNION ALL SELECT row_id, 'old ' || side FROM process_load_parties UNION ALL SELECT row_id, side FROM curated_parties)
    GROUP BY row_id
)
SELECT row_id,
       CASE WHEN final_rows = 0 THEN 'only_old' WHEN old_rows = 0 THEN 'only_final'
            WHEN changed_rows = final_rows THEN 'differs' ELSE 'same' END AS verdict,
       final_rows, CASE WHEN old_rows > 0 AND final_rows > 0 THEN coalesce(fields, []) END AS changed_columns,
       old_defendants, old_plaintiffs, final_defendants, final_plaintiffs
FROM counts LEFT JOIN changes USING (row_id)
WHERE old_rows + final_rows > 0
