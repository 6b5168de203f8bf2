SELECT 'policies_sold' AS table_name, purchase_id AS row_key, 'agent_id' AS column_name, 'FOREIGN_KEY' AS rule FROM (SELECT DISTINCT * FROM policies_sold) s WHERE agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agents p WHERE p.a_id = s.agent_id)
UNION ALL
SELECT 'policies_sold' AS table_name, purchase_id AS row_key, 'client_id' AS column_name, 'FOREIGN_KEY' AS rule FROM (SELECT DISTINCT * FROM policies_sold) s WHERE client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM policyholders p WHERE p.c_id = s.client_id)
UNION ALL
SELECT 'policies_sold' AS table_name, purchase_id AS row_key, 'policy_id' AS column_name, 'FOREIGN_KEY' AS rule FROM (SELECT DISTINCT * FROM policies_sold) s WHERE policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM policy_catalog p WHERE p.policy_id = s.policy_id)
