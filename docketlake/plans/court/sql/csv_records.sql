-- Every record of every file with its raw and its unquoted fields. The lookup sheet is cleaned first.
WITH texts AS (
    SELECT file_name,
           CASE WHEN file_name = 'case_types.csv'
                THEN regexp_replace(regexp_replace(regexp_replace(content, '(?m)\r$', '', 'g'), '^[^\n]*', 'header'),
                                    '(?m)^case_count,[^\n]*\n?', '', 'g')
                ELSE content END AS body
    FROM intake_files
), split AS (
    SELECT file_name, length(regexp_replace(body, '[^"]+', '', 'g')) % 2 = 0 AS quotes_close,
           regexp_extract_all(CASE WHEN ends_with(body, chr(10)) THEN body ELSE body || chr(10) END,
                              '(?:[^"\n]|"[^"]*")*\n') AS records
    FROM texts
), numbered AS (
    SELECT file_name, quotes_close, generate_subscripts(records, 1) - 1 AS record_number,
           regexp_extract_all(regexp_replace(unnest(records), '\r?\n$', ','), '((?:[^,"]|"[^"]*")*),', 1) AS raw
    FROM split
)
SELECT *, [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN raw] AS fields
FROM numbered
