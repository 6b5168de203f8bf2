SELECT s.client_id AS c_id, count(*) AS purchases, CAST(sum(s.amount) AS DECIMAL(22,2)) AS total_amount,
       min(s.date_purchased) AS first_purchase, max(s.date_purchased) AS last_purchase,
       count(DISTINCT s.policy_id) AS distinct_policies
FROM (SELECT DISTINCT * FROM policies_sold) s WHERE s.client_id IN (SELECT c_id FROM policyholders)
GROUP BY 1
