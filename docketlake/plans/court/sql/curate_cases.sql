-- uses: routed_rows
SELECT DISTINCT row_id, nullif(COLUMNS('^(case_number|caption|name)$'), 'NA'),
       nullif(dob, 'NA') AS birth_date, nullif(party_type, 'NA') AS role, nullif(COLUMNS('^(court|case_type)$'), 'NA'),
       dates[1] AS file_date, nullif(status, 'NA') AS case_status, nullif(court_system, 'NA') AS court_system,
       created_at AS create_date, updated_at AS update_date, nullif(location, 'NA') AS court_location,
       nullif(versions, 'NA') AS versions, category
FROM routed_rows
WHERE branch IN ('A', 'B1', 'B2') AND (id IS NULL OR row_id IS NOT NULL)
