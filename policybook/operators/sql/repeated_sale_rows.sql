SELECT purchase_id, count(*) AS copies FROM policies_sold GROUP BY purchase_id HAVING count(*) >= 2
