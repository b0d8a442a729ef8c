SELECT case_type, count(*) AS source_rows, count(*) FILTER (contains(upper(court_system), 'CIVIL')) AS civil_rows,
       (SELECT min(t.case_type) FROM case_types t WHERE lower(trim(t.case_type, ' ')) = lower(trim(s.case_type, ' '))) AS near_match
FROM source_data s
WHERE case_type NOT IN ('', 'NA') AND case_type NOT IN (SELECT case_type FROM case_types)
GROUP BY case_type
