SELECT 'agent_id' AS column_name, 'fk_agent' AS constraint_name, 'a_id' AS referenced_column_name, 'agents' AS referenced_table_name, count(*) FILTER (WHERE agent_id IS NULL) AS null_rows, count(*) FILTER (WHERE agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agents p WHERE p.a_id = s.agent_id)) AS orphan_rows FROM (SELECT DISTINCT * FROM policies_sold) s
UNION ALL
SELECT 'client_id' AS column_name, 'fk_client' AS constraint_name, 'c_id' AS referenced_column_name, 'policyholders' AS referenced_table_name, count(*) FILTER (WHERE client_id IS NULL) AS null_rows, count(*) FILTER (WHERE client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM policyholders p WHERE p.c_id = s.client_id)) AS orphan_rows FROM (SELECT DISTINCT * FROM policies_sold) s
UNION ALL
SELECT 'policy_id' AS column_name, 'fk_policy' AS constraint_name, 'policy_id' AS referenced_column_name, 'policy_catalog' AS referenced_table_name, count(*) FILTER (WHERE policy_id IS NULL) AS null_rows, count(*) FILTER (WHERE policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM policy_catalog p WHERE p.policy_id = s.policy_id)) AS orphan_rows FROM (SELECT DISTINCT * FROM policies_sold) s
