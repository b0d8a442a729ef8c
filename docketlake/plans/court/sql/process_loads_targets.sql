-- uses: offered_cases
SELECT * EXCLUDE (load_id, is_target, load_status, is_recent), if(is_recent, 1, 2) AS run
FROM offered_cases
WHERE load_status = 'completed' AND is_target
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY is_recent DESC, source_id, category) = 1
