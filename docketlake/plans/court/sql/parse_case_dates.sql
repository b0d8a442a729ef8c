-- uses: typed_rows
SELECT source_id, dates[1] AS file_date, dates[2] AS birth_date, dates[3] AS create_date, dates[4] AS update_date
FROM typed_rows
