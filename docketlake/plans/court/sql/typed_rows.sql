-- Every raw row with its integer id and its dates.
SELECT *, CASE WHEN regexp_full_match(id, ' *[+-]?\d+ *') THEN try_cast(id AS BIGINT) END AS row_id,
       [CASE WHEN d.y > '0000' THEN try(make_date(d.y::INTEGER, d.m::INTEGER, d.d::INTEGER)) END
        FOR d IN [regexp_extract(t, '^ *(\d{4})[-/.](\d\d?)[-/.](\d\d?)(?:\D|$)', ['y', 'm', 'd'])
                  FOR t IN [filing_date, dob, created_at, updated_at]]] AS dates
FROM source_data
