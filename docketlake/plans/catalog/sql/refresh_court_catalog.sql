-- uses: curate_cases, curate_defendants, curate_plaintiffs, personal_data_classes
WITH all_rows(table_name, sample_percent, sample_key, body) AS (
    SELECT 'source_data', 50, source_id::VARCHAR, to_json(t) FROM source_data t
    UNION ALL SELECT 'file_load_metadata', 85, load_id::VARCHAR, to_json(t) FROM file_load_metadata t
    UNION ALL SELECT 'case_types', 80, case_type, to_json(t) FROM case_types t
    UNION ALL SELECT 'final_cases', 80, row_id::VARCHAR, to_json(t) FROM curate_cases t
    UNION ALL SELECT 'final_defendants', 80, row_id::VARCHAR, to_json(t) FROM curate_defendants t
    UNION ALL SELECT 'final_plaintiffs', 80, row_id::VARCHAR, to_json(t) FROM curate_plaintiffs t
), cells AS (
    SELECT table_name, sample_percent, unnest(json_keys(body)) AS column_name, unnest(body ->> '$.*') AS v
    FROM all_rows WHERE ('0x' || md5(coalesce(sample_key, ''))[:8])::BIGINT % 100 < sample_percent
), counted AS (
    SELECT table_name, column_name, nullif(nullif(v, ''), 'NA') AS v, count(*) AS n
    FROM cells WHERE column_name NOT IN ('source_id', 'load_id', 'row_id', 'file_size_bytes', 'rows_loaded', 'case_count')
    GROUP BY ALL
), scored AS (
    SELECT table_name, column_name, precedence, class, list_contains(string_split(lower(column_name), '_'), class) AS is_hinted,
           sum(n * regexp_full_match(v, pattern)::INTEGER) / sum(n) FILTER (v IS NOT NULL) AS rate
    FROM counted, personal_data_classes GROUP BY ALL
), tags AS (
    SELECT table_name, column_name, arg_min(class, precedence) AS class
    FROM scored WHERE coalesce(rate >= if(is_hinted, 0.5, 0.8), is_hinted) GROUP BY ALL
)
SELECT table_name, column_name, sample_percent, count(*) AS sampled_rows, count(*) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count, coalesce(class, 'none') AS tag
FROM cells LEFT JOIN tags USING (table_name, column_name)
GROUP BY ALL
