WITH c AS (
  SELECT p.policy_id, p.name, upper(rtrim(p.type)) AS type, count(*) AS num_sold
  FROM (SELECT DISTINCT * FROM policies_sold) s JOIN policy_catalog p ON s.policy_id = p.policy_id
  GROUP BY p.policy_id, p.name, p.type)
SELECT type, policy_id, name, num_sold FROM (
  SELECT *, row_number() OVER (PARTITION BY type ORDER BY num_sold DESC, policy_id) AS rn FROM c)
WHERE rn = 1
