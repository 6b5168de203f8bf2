SELECT purchase_id, agent_id, client_id, policy_id, date_purchased, amount FROM (SELECT DISTINCT * FROM policies_sold)
