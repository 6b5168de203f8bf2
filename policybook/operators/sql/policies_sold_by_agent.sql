SELECT name, type, commission_percentage FROM policy_catalog
WHERE policy_id IN (SELECT policy_id FROM policies_sold WHERE agent_id = (SELECT min(a_id) FROM agents))
