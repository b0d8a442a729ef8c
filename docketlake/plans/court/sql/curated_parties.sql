-- uses: routed_rows, unpack_parties
SELECT r.row_id, p.* EXCLUDE (source_id, position)
FROM routed_rows r JOIN unpack_parties p USING (source_id)
WHERE branch IN ('A', 'B1') AND (id IS NULL OR row_id IS NOT NULL)
