SELECT a.a_name, CAST(CAST(p.commission_percentage AS DECIMAL(10,0)) * s.amount * 0.01 AS DECIMAL(26,4)) AS commission_earned_per_sale
FROM (SELECT DISTINCT * FROM policies_sold) s
JOIN policy_catalog p ON s.policy_id = p.policy_id
JOIN agents a ON a.a_id = s.agent_id
ORDER BY commission_earned_per_sale DESC, s.purchase_id
