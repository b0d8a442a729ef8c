-- uses: distribution_rows, upsert_datasets, insert_missing_distributions, tag_datasets, attach_policies_and_markings, insert_missing_conditions, assign_stewards
WITH events AS (
    SELECT kind AS table_name, 'stored' AS action FROM governance_entity WHERE kind IN ('agency', 'tag', 'person')
    UNION ALL SELECT 'dataset', 'stored' FROM dataset
    UNION ALL SELECT 'distribution', 'stored' FROM distribution_rows
    UNION ALL SELECT CASE kind WHEN 'permissible_use' THEN 'permissible_use_condition'
                               WHEN 'governance_role' THEN 'role_assignment' ELSE 'dataset_' || kind END, 'stored'
              FROM dataset_link
    UNION ALL SELECT 'agency', action FROM upsert_agencies
    UNION ALL SELECT 'person', action FROM upsert_people
    UNION ALL SELECT 'dataset', action FROM upsert_datasets
    UNION ALL SELECT 'tag', 'inserted' FROM insert_new_tags WHERE stored_id IS NULL
    UNION ALL SELECT 'distribution', 'inserted' FROM insert_missing_distributions
    UNION ALL SELECT 'dataset_tag', 'inserted' FROM tag_datasets
    UNION ALL SELECT 'dataset_' || kind, 'inserted' FROM attach_policies_and_markings
    UNION ALL SELECT 'permissible_use_condition', 'inserted' FROM insert_missing_conditions
    UNION ALL SELECT 'role_assignment', 'inserted' FROM assign_stewards
)
SELECT table_name, count(*) FILTER (action = 'stored') AS rows_before, count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'updated') AS updated, rows_before + inserted AS rows_after
FROM (SELECT unnest(['agency', 'tag', 'person', 'dataset', 'distribution', 'dataset_tag', 'dataset_policy',
                     'dataset_security_marking', 'permissible_use_condition', 'role_assignment']) AS table_name)
LEFT JOIN events USING (table_name)
GROUP BY table_name
