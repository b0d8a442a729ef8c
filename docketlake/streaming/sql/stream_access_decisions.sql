SELECT r.record_id AS request_id, d.record_id AS decision_id, r.dataset_id, d.status AS decision_type,
       r.recorded_on AS requested_on, d.recorded_on AS decided_on,
       CASE WHEN decided_on < requested_on THEN 'backdated'
            WHEN decided_on > requested_on + INTERVAL 30 DAY THEN 'slow' ELSE 'on_time' END AS timing
FROM access_audit r JOIN access_audit d ON d.record_id = r.linked_id
WHERE r.kind = 'request' AND d.kind = 'decision'
