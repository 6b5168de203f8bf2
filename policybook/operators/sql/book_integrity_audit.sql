SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'policy_catalog' AS table_name, 'NOT_NULL' AS rule, count(*) FILTER (WHERE policy_id IS NULL) + count(*) FILTER (WHERE name IS NULL) + count(*) FILTER (WHERE type IS NULL) + count(*) FILTER (WHERE commission_percentage IS NULL) AS violations FROM policy_catalog
UNION ALL
SELECT 'policy_catalog', 'PRIMARY_KEY', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM policy_catalog WHERE policy_id IS NOT NULL GROUP BY policy_id HAVING count(*) >= 2)
UNION ALL
SELECT 'policy_catalog', 'FOREIGN_KEY', 0
UNION ALL
SELECT 'policy_catalog', 'DOMAIN', count(*) FILTER (WHERE length(rtrim(name)) > 50) + count(*) FILTER (WHERE length(rtrim(type)) > 50) FROM policy_catalog
UNION ALL
SELECT 'agents' AS table_name, 'NOT_NULL' AS rule, count(*) FILTER (WHERE a_id IS NULL) + count(*) FILTER (WHERE a_name IS NULL) + count(*) FILTER (WHERE a_city IS NULL) + count(*) FILTER (WHERE a_zip IS NULL) AS violations FROM agents
UNION ALL
SELECT 'agents', 'PRIMARY_KEY', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM agents WHERE a_id IS NOT NULL GROUP BY a_id HAVING count(*) >= 2)
UNION ALL
SELECT 'agents', 'FOREIGN_KEY', 0
UNION ALL
SELECT 'agents', 'DOMAIN', count(*) FILTER (WHERE length(rtrim(a_name)) > 50) + count(*) FILTER (WHERE length(rtrim(a_city)) > 50) FROM agents
UNION ALL
SELECT 'policyholders' AS table_name, 'NOT_NULL' AS rule, count(*) FILTER (WHERE c_id IS NULL) + count(*) FILTER (WHERE c_name IS NULL) + count(*) FILTER (WHERE c_city IS NULL) + count(*) FILTER (WHERE c_zip IS NULL) AS violations FROM policyholders
UNION ALL
SELECT 'policyholders', 'PRIMARY_KEY', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM policyholders WHERE c_id IS NOT NULL GROUP BY c_id HAVING count(*) >= 2)
UNION ALL
SELECT 'policyholders', 'FOREIGN_KEY', 0
UNION ALL
SELECT 'policyholders', 'DOMAIN', count(*) FILTER (WHERE length(rtrim(c_name)) > 50) + count(*) FILTER (WHERE length(rtrim(c_city)) > 50) FROM policyholders
UNION ALL
SELECT 'policies_sold' AS table_name, 'NOT_NULL' AS rule, count(*) FILTER (WHERE purchase_id IS NULL) + count(*) FILTER (WHERE date_purchased IS NULL) + count(*) FILTER (WHERE amount IS NULL) AS violations FROM policies_sold
UNION ALL
SELECT 'policies_sold', 'PRIMARY_KEY', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM policies_sold WHERE purchase_id IS NOT NULL GROUP BY purchase_id HAVING count(*) >= 2)
UNION ALL
SELECT 'policies_sold', 'FOREIGN_KEY', count(*) FILTER (WHERE agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agents p WHERE p.a_id = s.agent_id)) + count(*) FILTER (WHERE client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM policyholders p WHERE p.c_id = s.client_id)) + count(*) FILTER (WHERE policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM policy_catalog p WHERE p.policy_id = s.policy_id)) FROM policies_sold s
UNION ALL
SELECT 'policies_sold', 'DOMAIN', count(*) FILTER (WHERE abs(amount) > 9999.99) FROM policies_sold
)
