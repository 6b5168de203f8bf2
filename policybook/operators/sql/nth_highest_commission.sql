WITH rates AS (
  SELECT DISTINCT commission_percentage FROM policy_catalog
  ORDER BY commission_percentage DESC LIMIT 1 OFFSET 1
)
SELECT name, type, commission_percentage
FROM policy_catalog JOIN rates USING (commission_percentage)
ORDER BY policy_id LIMIT 1
