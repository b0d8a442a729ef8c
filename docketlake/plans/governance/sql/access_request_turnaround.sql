-- uses: access_requests
SELECT a.entity_id AS agency_id, date_trunc('quarter', requested_on)::DATE AS quarter, count(*) AS requests,
       count(decided_on) AS decided, count(*) FILTER (lower(trim(status, ' ')) = 'approved') AS approved,
       count(*) FILTER (decided_on IS NULL AND lower(trim(status, ' ')) = 'pending' AND requested_on < '2024-01-02') AS overdue,
       median((epoch_us(decided_on) - epoch_us(requested_on)) / 3.6e9) FILTER (decided_on >= requested_on) AS median_hours
FROM access_requests
LEFT JOIN dataset d USING (dataset_id)
LEFT JOIN governance_entity a ON a.kind = 'agency' AND a.entity_id = d.agency_id
GROUP BY 1, 2
