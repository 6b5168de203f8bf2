SELECT s.policy_id, CAST(year(s.date_purchased) AS INTEGER) AS year, count(*) AS num_sold,
       CAST(sum(s.amount) AS DECIMAL(22,2)) AS total_amount
FROM (SELECT DISTINCT * FROM policies_sold) s WHERE s.policy_id IN (SELECT policy_id FROM policy_catalog)
GROUP BY 1, 2
