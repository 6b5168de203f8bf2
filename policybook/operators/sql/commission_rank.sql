SELECT policy_id, name, type, commission_percentage,
       dense_rank() OVER (ORDER BY commission_percentage DESC) AS commission_rank
FROM policy_catalog
