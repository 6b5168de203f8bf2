WITH r AS (SELECT DISTINCT request_id, policy_id FROM requests WHERE kind = 'cancel_policy'),
sold AS (SELECT policy_id, count(DISTINCT purchase_id) AS n FROM policies_sold WHERE policy_id IS NOT NULL GROUP BY policy_id),
f AS (SELECT policy_id, min(request_id) AS first FROM r WHERE policy_id IN (SELECT policy_id FROM sold) GROUP BY policy_id)
SELECT r.request_id, r.policy_id,
  CASE WHEN r.request_id = f.first THEN 'REMOVED' ELSE 'NOT_FOUND' END AS status,
  CASE WHEN r.request_id = f.first THEN sold.n ELSE 0 END AS sales_removed
FROM r LEFT JOIN f USING (policy_id) LEFT JOIN sold USING (policy_id)
