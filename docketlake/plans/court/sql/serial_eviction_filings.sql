-- uses: curate_cases, party_names
WITH filings AS (
    SELECT row_id, min(file_date) AS filed FROM curate_cases WHERE category = 'EVICTION' AND file_date IS NOT NULL GROUP BY row_id
), pairs AS (
    SELECT p.party AS plaintiff, d.party AS defendant, filed,
           filed - lag(filed) OVER (PARTITION BY p.party, d.party ORDER BY filed) AS gap
    FROM filings JOIN party_names p USING (row_id) JOIN party_names d USING (row_id)
    WHERE p.side = 'plaintiff' AND d.side = 'defendant'
)
SELECT plaintiff, defendant, count(*) AS filings, min(filed) AS first_filed, max(filed) AS last_filed,
       min(gap)::INTEGER AS shortest_gap_days
FROM pairs GROUP BY ALL HAVING count(*) >= 2
