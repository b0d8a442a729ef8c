-- uses: curate_cases
WITH monthly AS (
    SELECT court, category, date_trunc('month', file_date)::DATE AS month, count(DISTINCT row_id) AS cases
    FROM curate_cases WHERE row_id IS NOT NULL AND file_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(b.cases, 0) AS cases_year_before
FROM monthly m
LEFT JOIN monthly b ON b.court IS NOT DISTINCT FROM m.court AND b.category = m.category AND b.month + INTERVAL 1 YEAR = m.month
