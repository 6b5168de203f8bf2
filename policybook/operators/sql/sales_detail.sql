SELECT s.purchase_id, s.agent_id, s.client_id, s.policy_id, s.date_purchased, s.amount,
       p.name, p.type, p.commission_percentage, a.a_name
FROM (SELECT DISTINCT * FROM policies_sold) s
JOIN policy_catalog p ON s.policy_id = p.policy_id
JOIN agents a ON a.a_id = s.agent_id
