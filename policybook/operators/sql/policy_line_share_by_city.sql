WITH lines AS (
  SELECT upper(rtrim(c.c_city)) AS city, upper(rtrim(p.type)) AS type, count(*) AS sales,
         CAST(sum(s.amount) AS DECIMAL(22,2)) AS premium
  FROM (SELECT DISTINCT * FROM policies_sold) s
  JOIN policyholders c ON s.client_id = c.c_id
  JOIN policy_catalog p ON s.policy_id = p.policy_id
  GROUP BY 1, 2
)
SELECT city, type, sales, premium,
       sales / sum(sales) OVER (PARTITION BY city) AS sales_share,
       CAST(rank() OVER (PARTITION BY city ORDER BY sales DESC) AS INTEGER) AS rank_in_city
FROM lines
