-- uses: crawled_columns
SELECT asset, column_name,
       CASE WHEN previous_type IS NULL THEN 'added' WHEN NOT is_present THEN 'missing'
            WHEN previous_type <> latest_type THEN 'changed' ELSE 'unchanged' END AS change,
       latest_type AS data_type, previous_type, first_seen, last_seen, false AS marked_deleted
FROM (SELECT asset, column_name, bool_or(is_latest) AS is_present, arg_max(data_type, crawled_on) AS latest_type,
             arg_max(data_type, crawled_on) FILTER (NOT is_latest) AS previous_type,
             min(crawled_on) AS first_seen, max(crawled_on) AS last_seen
      FROM crawled_columns GROUP BY ALL)
