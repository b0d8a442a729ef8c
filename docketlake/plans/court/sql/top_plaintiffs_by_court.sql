-- uses: curate_cases, party_names
WITH filed AS (
    SELECT *, count(*) OVER (PARTITION BY court, category) AS total
    FROM (SELECT DISTINCT court, category, row_id FROM curate_cases
          WHERE category IN ('DEBT', 'EVICTION') AND court IS NOT NULL AND row_id IS NOT NULL)
), counted AS (
    SELECT court, category, party AS plaintiff, total, count(*) AS cases
    FROM filed JOIN party_names USING (row_id) WHERE side = 'plaintiff' GROUP BY ALL
)
SELECT court, category, (row_number() OVER (PARTITION BY court, category ORDER BY cases DESC, plaintiff))::INTEGER AS position,
       plaintiff, cases, cases / total AS share
FROM counted
QUALIFY position <= 10
