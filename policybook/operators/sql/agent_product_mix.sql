SELECT s.agent_id AS a_id, s.policy_id, count(*) AS num_sold, CAST(sum(s.amount) AS DECIMAL(22,2)) AS total_amount
FROM (SELECT DISTINCT * FROM policies_sold) s
WHERE s.policy_id IN (SELECT policy_id FROM policy_catalog) AND s.agent_id IN (SELECT a_id FROM agents)
GROUP BY 1, 2
