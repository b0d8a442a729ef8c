-- uses: latest_crawl
SELECT CASE WHEN schema_name = 'court' AND table_kind IN ('table', 'view') THEN 'court'
            WHEN NOT contains(schema_name, 'public') THEN NULL
            WHEN table_kind = 'table' AND regexp_matches(table_name,
                'agency|dataset|distribution|tag|policy|permissible_use|security_marking|governance_role|person|'
                || 'role_assignment|decision_log|data_access_request|glossary_term') THEN 'governance_tables'
            WHEN table_kind = 'view' AND regexp_matches(table_name,
                'vw_(catalog_dataset|permissible_use|governance_assignments|data_access_request)') THEN 'governance_views'
       END AS job,
       asset, table_kind, count(*) AS column_count
FROM latest_crawl
WHERE job IS NOT NULL
GROUP BY ALL
