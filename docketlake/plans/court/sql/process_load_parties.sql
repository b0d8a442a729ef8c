-- uses: typed_rows, process_loads_all, pending_loads, unpack_parties
SELECT p.source_id, side, position, s.load_id, s.row_id, p.* EXCLUDE (source_id, side, position)
FROM typed_rows s
JOIN file_load_metadata l ON l.load_id = s.load_id AND load_status = 'completed'
JOIN process_loads_all c ON c.row_id = s.row_id
JOIN unpack_parties p ON p.source_id = s.source_id
WHERE c.run = 1 OR s.load_id IN (SELECT load_id FROM pending_loads)
