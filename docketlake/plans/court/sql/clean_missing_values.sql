SELECT source_id, row_num, id,
       nullif(nullif(COLUMNS('^(case_number|caption|name|dob|party_type|court|court_id|case_type|filing_date|status)$'), 'NA'), ''),
       nullif(nullif(COLUMNS('^(court_system|checksum|misc|last_scrape|not_found_at)$'), 'NA'), ''),
       created_at, updated_at,
       nullif(nullif(COLUMNS('^(tracking_number|case_type_code|location|defendant|plaintiff)$'), 'NA'), ''),
       error,
       nullif(nullif(COLUMNS('^(versions|parser|cjis|sentence_length)$'), 'NA'), '')
FROM source_data
