SELECT 'policyholders' AS table_name, greatest(150, coalesce(max(c_id) + 1, 150)) AS next_id FROM policyholders
UNION ALL SELECT 'agents', greatest(250, coalesce(max(a_id) + 1, 250)) FROM agents
UNION ALL SELECT 'policies_sold', greatest(450, coalesce(max(purchase_id) + 1, 450)) FROM policies_sold
