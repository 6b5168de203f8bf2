SELECT upper(rtrim(c.c_city)) AS city, s.policy_id, count(*) AS num_sold
FROM (SELECT DISTINCT * FROM policies_sold) s
JOIN policyholders c ON s.client_id = c.c_id
WHERE s.policy_id IN (SELECT policy_id FROM policy_catalog)
GROUP BY 1, 2
