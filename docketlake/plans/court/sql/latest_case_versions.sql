-- uses: curate_cases
SELECT row_id, case_number, court, case_status, update_date, count(*) OVER same_id AS case_rows,
       count(DISTINCT case_status) OVER same_id AS statuses,
       list_sort(list_distinct(list(category) OVER same_id)) AS categories
FROM (SELECT * REPLACE (nullif(nullif(update_date, ''), 'NA') AS update_date) FROM curate_cases WHERE row_id IS NOT NULL)
WINDOW same_id AS (PARTITION BY row_id)
QUALIFY row_number() OVER (same_id ORDER BY update_date DESC, case_status DESC, court DESC, case_number DESC) = 1
