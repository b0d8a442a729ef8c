-- uses: court_files, load_intake_files, record_load_ledger, reload_case_type_lookup
WITH replaced AS (
    SELECT load_id FROM record_load_ledger JOIN court_files USING (file_name) WHERE is_good
), landed AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER () AS source_id)
    FROM (FROM source_data ANTI JOIN replaced USING (load_id) UNION ALL BY NAME FROM load_intake_files)
), rebuilt AS (
    WITH source_data AS (FROM landed), case_types AS (FROM reload_case_type_lookup)
    FROM (
        -- inline: rebuild_curated_tables
    )
)
SELECT 'Files Loaded' AS metric, count(*)::VARCHAR AS count FROM record_load_ledger WHERE load_status = 'completed'
UNION ALL SELECT 'Total Source Rows', count(*)::VARCHAR FROM landed
UNION ALL SELECT replace(table_name, 'Cases', 'Processed Cases'), row_count::VARCHAR FROM rebuilt
