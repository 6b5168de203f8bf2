SELECT a.a_id, CAST(year(s.date_purchased) AS INTEGER) AS year, count(*) AS sales,
       CAST(sum(CAST(CAST(p.commission_percentage AS DECIMAL(10,0)) * s.amount * 0.01 AS DECIMAL(26,4))) AS DECIMAL(36,4)) AS total_commission
FROM (SELECT DISTINCT * FROM policies_sold) s
  JOIN policy_catalog p ON s.policy_id = p.policy_id
  JOIN agents a ON a.a_id = s.agent_id
GROUP BY 1, 2
