WITH r AS (SELECT DISTINCT request_id, purchase_id FROM requests WHERE kind = 'cancel'),
f AS (SELECT purchase_id, min(request_id) AS first FROM r
      WHERE purchase_id IN (SELECT purchase_id FROM policies_sold) GROUP BY purchase_id)
SELECT r.request_id, r.purchase_id,
  CASE WHEN r.request_id = f.first THEN 'REMOVED' ELSE 'NOT_FOUND' END AS status
FROM r LEFT JOIN f USING (purchase_id)
