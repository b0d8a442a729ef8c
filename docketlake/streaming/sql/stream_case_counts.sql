-- uses: curate_cases
SELECT court, category, count(*) AS case_rows, max(file_date) AS latest_filing FROM curate_cases GROUP BY ALL
