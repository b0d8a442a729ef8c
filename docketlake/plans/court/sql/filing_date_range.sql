-- uses: curate_cases
SELECT min(file_date) AS earliest_case, max(file_date) AS latest_case, count(*) AS total_cases FROM curate_cases
