SELECT policy_id, name, type, commission_percentage FROM policy_catalog
WHERE policy_id NOT IN (SELECT policy_id FROM policies_sold WHERE policy_id IS NOT NULL)
