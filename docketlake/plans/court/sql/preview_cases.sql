-- uses: curate_cases
SELECT (row_number() OVER (ORDER BY row_id, case_number, caption, case_type, file_date, category))::INTEGER AS position, *
FROM (SELECT row_id, case_number, caption[:50] AS caption, case_type, file_date, category FROM curate_cases)
QUALIFY position <= 5
