WITH sales AS (
  SELECT DISTINCT s.purchase_id, s.client_id, s.date_purchased
  FROM policies_sold s
  WHERE s.client_id IN (SELECT c_id FROM policyholders)
), gaps AS (
  SELECT client_id, date_purchased,
         date_diff('day', lag(date_purchased) OVER (PARTITION BY client_id ORDER BY date_purchased, purchase_id), date_purchased) AS gap
  FROM sales
)
SELECT client_id AS c_id, count(*) AS purchases, min(date_purchased) AS first_purchase, max(date_purchased) AS last_purchase,
       count(gap) AS gaps, avg(gap) AS mean_gap_days, quantile_cont(gap, 0.5) AS median_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps
GROUP BY client_id
