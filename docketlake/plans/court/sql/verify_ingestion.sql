-- uses: curate_cases, curated_parties
WITH everything AS (
    SELECT 'source_data' AS subject, 0 AS row_id FROM source_data
    UNION ALL SELECT 'case_types', 0 FROM case_types
    UNION ALL SELECT 'final_cases', row_id FROM curate_cases
    UNION ALL SELECT 'final_' || side || 's', row_id FROM curated_parties
), sizes AS (
    SELECT t.subject, floor, count(e.subject) AS n, count(e.subject) - count(row_id) AS nulls, count(DISTINCT row_id) AS ids
    FROM (VALUES ('source_data', 25000), ('case_types', 300), ('final_cases', 0), ('final_defendants', 0),
                 ('final_plaintiffs', 0)) t(subject, floor)
    LEFT JOIN everything e ON e.subject = t.subject
    GROUP BY ALL
), sides AS (
    SELECT list(DISTINCT side) AS sides FROM curated_parties WHERE row_id IN (SELECT row_id FROM curate_cases) GROUP BY row_id
), linked AS (
    SELECT check_name, (SELECT count(*) FROM sides WHERE list_has_all(sides.sides, needed)) AS linked
    FROM (VALUES ('with_defendants', ['defendant']), ('with_plaintiffs', ['plaintiff']),
                 ('with_both', ['defendant', 'plaintiff'])) t(check_name, needed)
)
SELECT 'rows' AS check_name, subject, n AS count, NULL::DOUBLE AS percentage,
       CASE WHEN n = 0 THEN 'fail' WHEN n <= floor THEN 'warn' ELSE 'pass' END AS status
FROM sizes
UNION ALL SELECT 'null_row_id', subject, nulls, NULL, if(nulls = 0, 'pass', 'fail') FROM sizes WHERE subject LIKE 'final%'
UNION ALL SELECT 'duplicate_ids', subject, n - ids, NULL, if(n = ids, 'pass', 'warn') FROM sizes WHERE subject = 'final_cases'
UNION ALL SELECT 'null_category', 'final_cases', count(*) - count(category), NULL,
                 if(count(category) * 2 > count(*), 'pass', 'warn') FROM curate_cases
UNION ALL SELECT check_name, subject, linked, ((20000 * linked + n) // nullif(2 * n, 0)) / 100, NULL
          FROM linked, sizes WHERE subject = 'final_cases'
