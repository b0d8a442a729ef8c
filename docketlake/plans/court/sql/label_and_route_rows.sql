-- uses: routed_rows
SELECT source_id, subtype, id, case_type, category, branch FROM routed_rows
