-- uses: routed_rows, curated_parties, distribution_rows
WITH cases AS (
    SELECT row_id, source_id FROM routed_rows WHERE branch = 'A' AND (id IS NULL OR row_id IS NOT NULL)
), checked(table_name, rules, column_name, cells, parents) AS (
    SELECT 'source_data', ['primary_key'], 'source_id', list(source_id::VARCHAR), []::VARCHAR[] FROM source_data
    UNION ALL SELECT 'file_load_metadata', ['primary_key'], 'load_id', list(load_id::VARCHAR), [] FROM file_load_metadata
    UNION ALL SELECT 'file_load_metadata', ['unique', 'not_null'], 'file_name', list(file_name), [] FROM file_load_metadata
    UNION ALL SELECT 'case_types', ['primary_key'], 'case_type,subtype', list(case_type || chr(1) || subtype), [] FROM case_types
    UNION ALL SELECT 'governance_entity', ['primary_key'], 'entity_id', list(entity_id), [] FROM governance_entity
    UNION ALL SELECT 'dataset', ['primary_key'], 'dataset_id', list(dataset_id), [] FROM dataset
    UNION ALL SELECT 'dataset', ['unique', 'not_null'], 'source_identifier', list(source_identifier), [] FROM dataset
    UNION ALL SELECT 'dataset', ['not_null'], 'title', list(title), [] FROM dataset
    UNION ALL SELECT 'dataset', ['not_null'], 'created_at', list(created_at::VARCHAR), [] FROM dataset
    UNION ALL SELECT 'dataset', ['not_null'], 'updated_at', list(updated_at::VARCHAR), [] FROM dataset
    UNION ALL SELECT 'dataset', ['not_null'], 'is_sensitive', list(is_sensitive::VARCHAR), [] FROM dataset
    UNION ALL SELECT 'dataset', ['not_null'], 'harvest_timestamp', list(harvest_timestamp::VARCHAR), [] FROM dataset
    UNION ALL SELECT 'distribution', ['primary_key'], 'distribution_id', list(distribution_id), [] FROM distribution_rows
    UNION ALL SELECT 'distribution', ['not_null'], 'created_at', list(created_at::VARCHAR), [] FROM distribution_rows
    UNION ALL SELECT 'dataset_link', ['primary_key'], 'link_id', list(link_id), [] FROM dataset_link
    UNION ALL SELECT 'access_audit', ['primary_key'], 'record_id', list(record_id), [] FROM access_audit
    UNION ALL SELECT 'dataset_lineage', ['primary_key'], 'dataset_lineage_id', list(dataset_lineage_id), [] FROM dataset_lineage
    UNION ALL SELECT 'cases', ['primary_key'], 'row_id', list(row_id::VARCHAR), [] FROM cases
    UNION ALL SELECT 'cases', ['foreign_key'], 'source_id', list(source_id::VARCHAR),
                     (SELECT list(source_id::VARCHAR) FROM source_data) FROM cases
    UNION ALL SELECT 'defendants', ['foreign_key'], 'row_id', list(row_id::VARCHAR),
                     (SELECT list(row_id::VARCHAR) FROM cases) FROM curated_parties WHERE side = 'defendant'
    UNION ALL SELECT 'plaintiffs', ['foreign_key'], 'row_id', list(row_id::VARCHAR),
                     (SELECT list(row_id::VARCHAR) FROM cases) FROM curated_parties WHERE side = 'plaintiff'
), counted AS (
    SELECT table_name, column_name, cell, count(*) AS copies
    FROM (SELECT table_name, column_name, unnest(cells) AS cell FROM checked) GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN cell IS NULL THEN rule IN ('primary_key', 'not_null')
                   WHEN rule = 'foreign_key' THEN has_parent IS NULL
                   ELSE rule <> 'not_null' AND copies > 1 END AS is_bad
    FROM (SELECT table_name, column_name, unnest(rules) AS rule FROM checked)
    LEFT JOIN counted USING (table_name, column_name)
    LEFT JOIN (SELECT DISTINCT table_name, column_name, unnest(parents) AS cell, true AS has_parent FROM checked)
         USING (table_name, column_name, cell)
)
SELECT table_name, rule, column_name, coalesce(sum(copies), 0)::BIGINT AS rows_checked,
       coalesce(sum(copies) FILTER (is_bad), 0)::BIGINT AS bad_rows, count(cell) FILTER (is_bad) AS bad_values
FROM judged GROUP BY ALL
