SELECT name, type, num_sold FROM (
  SELECT p.policy_id, p.name, p.type, count(*) AS num_sold
  FROM (SELECT DISTINCT * FROM policies_sold) s JOIN policy_catalog p ON s.policy_id = p.policy_id
  GROUP BY p.policy_id, p.name, p.type)
ORDER BY num_sold DESC, policy_id
LIMIT 1
