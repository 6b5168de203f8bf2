WITH r AS (SELECT DISTINCT request_id, kind, client_id, agent_id, policy_id FROM requests
           WHERE kind IN ('delete_client', 'delete_agent', 'delete_policy'))
SELECT request_id, 'policyholders' AS table_name, client_id AS row_key, '45000' AS sqlstate, 'Cannot delete from this table' AS message
FROM r WHERE kind = 'delete_client' AND client_id IN (SELECT c_id FROM policyholders)
UNION ALL
SELECT request_id, 'agents', agent_id, '45000', 'Cannot delete from this table'
FROM r WHERE kind = 'delete_agent' AND agent_id IN (SELECT a_id FROM agents)
UNION ALL
SELECT request_id, 'policy_catalog', policy_id, '45000', 'Cannot delete from this table'
FROM r WHERE kind = 'delete_policy' AND policy_id IN (SELECT policy_id FROM policy_catalog)
