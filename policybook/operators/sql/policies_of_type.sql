SELECT policy_id, name, type, commission_percentage FROM policy_catalog
WHERE upper(rtrim(type)) = upper(rtrim((SELECT type FROM policy_catalog WHERE policy_id IS NOT NULL ORDER BY policy_id LIMIT 1)))
