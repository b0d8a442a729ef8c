-- uses: curate_cases
SELECT category, n AS count, ((20000 * n + total) // (2 * total)) / 100 AS percentage,
       (row_number() OVER (ORDER BY n DESC, category))::INTEGER AS position
FROM (SELECT category, count(*) AS n, (SELECT count(*) FROM curate_cases) AS total FROM curate_cases GROUP BY category)
