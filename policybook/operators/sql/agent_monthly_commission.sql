WITH monthly AS (
  SELECT s.agent_id AS a_id, CAST(date_trunc('month', s.date_purchased) AS DATE) AS month, count(*) AS sales,
         CAST(sum(CAST(CAST(p.commission_percentage AS DECIMAL(10,0)) * s.amount * 0.01 AS DECIMAL(26,4))) AS DECIMAL(36,4)) AS commission
  FROM (SELECT DISTINCT * FROM policies_sold) s
  JOIN policy_catalog p ON s.policy_id = p.policy_id
  WHERE s.agent_id IN (SELECT a_id FROM agents)
  GROUP BY 1, 2
)
SELECT a_id, month, sales, commission,
       CAST(sum(commission) OVER (PARTITION BY a_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(36,4)) AS running_commission
FROM monthly
