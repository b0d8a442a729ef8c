-- uses: curate_cases
SELECT dimension, (row_number() OVER (PARTITION BY dimension ORDER BY n DESC, value NULLS LAST))::INTEGER AS position,
       value, n AS count
FROM (SELECT 'court' AS dimension, court AS value, count(*) AS n FROM curate_cases GROUP BY court
      UNION ALL
      SELECT 'court_system', court_system, count(*) FROM curate_cases GROUP BY court_system HAVING court_system NOTNULL)
QUALIFY position <= 10
