-- uses: latest_crawl, personal_data_classes
WITH scored AS (
    SELECT asset, column_name, precedence, class, len(vals)::INTEGER AS value_count,
           len([v FOR v IN vals IF regexp_full_match(v, pattern)]) / nullif(len(vals), 0) AS rate,
           list_contains(string_split(lower(column_name), '_'), class) AS is_hinted
    FROM (SELECT *, [v FOR v IN coalesce(sample_values, []) IF v NOT IN ('', 'NA')] AS vals FROM latest_crawl), personal_data_classes
)
SELECT asset, column_name, value_count, if(qualifies, class, 'none') AS tag, CASE WHEN qualifies THEN rate END AS match_rate
FROM (SELECT *, coalesce(rate >= if(is_hinted, 0.5, 0.8), is_hinted) AS qualifies FROM scored)
QUALIFY row_number() OVER (PARTITION BY asset, column_name ORDER BY qualifies DESC, precedence) = 1
