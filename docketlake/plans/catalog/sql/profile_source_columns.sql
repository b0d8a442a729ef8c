SELECT column_name, count(*) AS row_count, count(*) - count(v) AS null_count, count(*) FILTER (v = '') AS empty_count,
       count(*) FILTER (v = 'NA') AS na_count, count(DISTINCT v) AS distinct_count, min(v) AS min_value, max(v) AS max_value,
       min(length(v))::INTEGER AS min_length, max(length(v))::INTEGER AS max_length, avg(length(v)) AS mean_length
FROM (SELECT * EXCLUDE (source_id, load_id, loaded_at) FROM source_data) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
