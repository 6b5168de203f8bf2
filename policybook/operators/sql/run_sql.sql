SELECT DISTINCT purchase_id, agent_id, client_id, policy_id, date_purchased, amount
FROM policies_sold
WHERE agent_id = (SELECT min(a_id) FROM agents)
