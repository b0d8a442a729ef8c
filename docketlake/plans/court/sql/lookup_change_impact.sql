-- uses: routed_rows, reload_case_type_lookup
WITH before AS (
    SELECT source_id, case_type, court_system, on_other_docket OR coalesce(cjis <> 'NA', false) AS is_excluded,
           string_agg(DISTINCT category, '+' ORDER BY category) FILTER (branch IN ('A', 'B1', 'B2')) AS old_outcome
    FROM routed_rows GROUP BY ALL
), relabelled AS (
    SELECT source_id, case_type, old_outcome,
           CASE WHEN target IS NOT NULL THEN CASE WHEN NOT is_excluded THEN target END
                WHEN contains(upper(court_system), 'CIVIL') THEN if(subtype = 'X', 'OTHER CIVIL', 'NO INFORMATION') END AS kept
    FROM before
    LEFT JOIN reload_case_type_lookup USING (case_type)
    LEFT JOIN (VALUES ('D', 'DEBT'), ('E', 'EVICTION'), ('PD', 'POSSIBLE DEBT'), ('PE', 'POSSIBLE EVICTION'),
                      ('PE, PD', 'UNDETERMINED'), ('PD, PE', 'UNDETERMINED')) t(subtype, target) USING (subtype)
), outcomes AS (
    SELECT source_id, case_type, coalesce(old_outcome, 'NONE') AS old_outcome,
           coalesce(string_agg(DISTINCT kept, '+' ORDER BY kept), 'NONE') AS new_outcome
    FROM relabelled GROUP BY ALL
)
SELECT case_type, old_outcome, new_outcome, count(*) AS source_rows FROM outcomes WHERE old_outcome <> new_outcome GROUP BY ALL
