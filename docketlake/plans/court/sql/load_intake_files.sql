-- uses: court_file_rows
SELECT * EXCLUDE (record_number) FROM court_file_rows
