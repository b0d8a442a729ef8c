SELECT request.record_id AS request_id, dataset.dataset_id, title AS dataset_title, request.actor AS requested_by,
       request.recorded_on AS requested_on, request.detail AS purpose, request.status, decision.status AS decision_type,
       decision.detail AS decision_text, decision.actor AS decided_by, decision.recorded_on AS decided_on
FROM access_audit request
LEFT JOIN dataset USING (dataset_id)
LEFT JOIN access_audit decision ON decision.kind = 'decision' AND decision.record_id = request.linked_id
WHERE request.kind = 'request'
