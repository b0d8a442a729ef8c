-- uses: curate_cases, curate_defendants
SELECT row_id, case_number, caption, category, file_date, curate_defendants.name AS defendant_name, city, state
FROM curate_cases LEFT JOIN curate_defendants USING (row_id)
