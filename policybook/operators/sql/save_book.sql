SELECT 'policy_catalog' AS table_name, count(*) AS rows_written FROM policy_catalog
UNION ALL SELECT 'agents', count(*) FROM agents
UNION ALL SELECT 'policyholders', count(*) FROM policyholders
UNION ALL SELECT 'policies_sold', count(*) FROM policies_sold
