-- uses: routed_rows
-- The case that each raw row offers to incremental processing, with the state of its load.
SELECT row_id, v[1] AS case_number, v[2] AS caption, v[3] AS name, v[4] AS birth_date, v[5] AS role, v[6] AS court,
       v[7] AS case_type, dates[1] AS file_date, v[8] AS case_status, v[9] AS court_system, created_at AS create_date,
       updated_at AS update_date, v[10] AS court_location, v[11] AS versions,
       CASE WHEN subtype IS NOT NULL AND category = 'NO INFORMATION' THEN 'UNKNOWN' ELSE category END AS category,
       source_id, load_id, is_target, load_status, coalesce(load_started_at >= '2023-07-01', false) AS is_recent
FROM (SELECT *, [CASE WHEN t NOT IN ('', 'NA') THEN t END FOR t IN [
                 case_number, caption, name, dob, party_type, court, case_type, status, court_system, location, versions]] AS v
      FROM routed_rows)
JOIN file_load_metadata USING (load_id)
WHERE row_id IS NOT NULL AND NOT on_other_docket AND coalesce(cjis, '') IN ('', 'NA')
