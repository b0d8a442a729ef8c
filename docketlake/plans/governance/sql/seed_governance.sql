WITH seeds(kind, name, uses) AS (
    SELECT 'governance_role', unnest(['Data Owner', 'Data Steward', 'Privacy Officer', 'Security Officer',
                                      'Data Governance Council Chair']), []::VARCHAR[]
    UNION ALL SELECT 'security_marking', unnest(['Public', 'Controlled Unclassified Information', 'High-Value Asset']), []
    UNION ALL VALUES
        ('policy', 'Privacy Act of 1974', ['Program service delivery', 'Statistical analysis with de-identification']),
        ('policy', 'CIPSEA Confidentiality', ['Statistical release']),
        ('policy', 'OMB M-19-23 FDS Strategy', ['Data inventory publication']),
        ('policy', 'FedRAMP High Baseline', ['Operational monitoring']),
        ('policy', 'Records Retention Schedule', [])
), named AS (
    SELECT kind, name, NULL::VARCHAR AS policy_name, entity_id AS stored_id FROM governance_entity SEMI JOIN seeds USING (kind)
    UNION ALL
    SELECT kind, name, NULL, NULL FROM seeds s ANTI JOIN governance_entity e ON e.kind = s.kind AND lower(e.name) = lower(s.name)
), stored_uses AS (
    FROM governance_entity WHERE kind = 'permissible_use'
)
FROM named
UNION ALL
SELECT u.kind, u.name, p.name, u.entity_id FROM stored_uses u LEFT JOIN named p ON p.kind = 'policy' AND p.stored_id = u.parent_id
UNION ALL
SELECT 'permissible_use', use_case, o.name, NULL
FROM (SELECT name, stored_id, unnest(uses) AS use_case FROM named JOIN seeds USING (kind, name)) o
ANTI JOIN stored_uses u ON u.parent_id = o.stored_id AND lower(u.name) = lower(use_case)
