-- uses: csv_records, court_files
SELECT file_name, record_number,
       v[1] AS row_num, v[2] AS id, v[3] AS case_number, v[4] AS caption, v[5] AS name, v[6] AS dob,
       v[7] AS party_type, v[8] AS court, v[9] AS court_id, v[10] AS case_type, v[11] AS filing_date,
       v[12] AS status, v[13] AS court_system, v[14] AS checksum, v[15] AS misc, v[16] AS last_scrape,
       v[17] AS not_found_at, v[18] AS created_at, v[19] AS updated_at, v[20] AS tracking_number,
       v[21] AS case_type_code, v[22] AS location, v[23] AS defendant, v[24] AS plaintiff, v[25] AS error,
       v[26] AS versions, v[27] AS parser, v[28] AS cjis, v[29] AS sentence_length
FROM (SELECT file_name, record_number, [nullif(f, 'NA') FOR f IN fields] AS v
      FROM csv_records JOIN court_files USING (file_name)
      WHERE is_good AND record_number > 0)
