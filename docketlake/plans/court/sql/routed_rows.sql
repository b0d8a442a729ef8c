-- uses: typed_rows
SELECT s.*, subtype,
       CASE subtype WHEN 'D' THEN 'DEBT' WHEN 'E' THEN 'EVICTION'
                    WHEN 'PD' THEN 'POSSIBLE DEBT' WHEN 'PE' THEN 'POSSIBLE EVICTION'
                    WHEN 'PE, PD' THEN 'UNDETERMINED' WHEN 'PD, PE' THEN 'UNDETERMINED'
                    WHEN 'X' THEN 'OTHER CIVIL' ELSE 'NO INFORMATION' END AS category,
       category NOT IN ('OTHER CIVIL', 'NO INFORMATION') AS is_target,
       regexp_matches(upper(coalesce(court_system, '')), 'CRIMINAL|FAMILY|TRAFFIC|PROBATE') AS on_other_docket,
       CASE WHEN is_target AND (on_other_docket OR cjis <> 'NA') THEN 'excluded'
            WHEN is_target THEN 'A'
            WHEN contains(court_system, 'CIVIL') THEN 'B1'
            WHEN contains(upper(court_system), 'CIVIL') THEN 'B2'
            ELSE 'dropped' END AS branch
FROM typed_rows s LEFT JOIN case_types USING (case_type)
