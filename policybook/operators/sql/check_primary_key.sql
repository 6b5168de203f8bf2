SELECT 'policy_catalog' AS table_name, policy_id AS row_key, 'policy_id' AS column_name, 'PRIMARY_KEY' AS rule, count(*) AS row_count FROM policy_catalog WHERE policy_id IS NOT NULL GROUP BY policy_id HAVING count(*) >= 2
UNION ALL
SELECT 'agents' AS table_name, a_id AS row_key, 'a_id' AS column_name, 'PRIMARY_KEY' AS rule, count(*) AS row_count FROM agents WHERE a_id IS NOT NULL GROUP BY a_id HAVING count(*) >= 2
UNION ALL
SELECT 'policyholders' AS table_name, c_id AS row_key, 'c_id' AS column_name, 'PRIMARY_KEY' AS rule, count(*) AS row_count FROM policyholders WHERE c_id IS NOT NULL GROUP BY c_id HAVING count(*) >= 2
UNION ALL
SELECT 'policies_sold' AS table_name, purchase_id AS row_key, 'purchase_id' AS column_name, 'PRIMARY_KEY' AS rule, count(*) AS row_count FROM policies_sold WHERE purchase_id IS NOT NULL GROUP BY purchase_id HAVING count(*) >= 2
