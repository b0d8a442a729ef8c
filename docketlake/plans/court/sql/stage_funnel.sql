-- uses: routed_rows, curate_cases
SELECT * FROM (VALUES
    ('source_data', 1, (SELECT count(*) FROM source_data)),
    ('vw_label_cases', 2, (SELECT count(*) FROM routed_rows)),
    ('vw_limit_by_subtype', 3, (SELECT count(*) FROM routed_rows WHERE branch IN ('A', 'excluded'))),
    ('vw_drop_extras', 4, (SELECT count(*) FROM routed_rows WHERE branch = 'A')),
    ('final_cases', 5, (SELECT count(*) FROM curate_cases))
) t(step, position, row_count)
