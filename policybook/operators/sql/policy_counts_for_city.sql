SELECT count(*) AS num_sold, p.name, p.type
FROM (SELECT DISTINCT * FROM policies_sold) s
JOIN policy_catalog p ON s.policy_id = p.policy_id
WHERE s.client_id IN (SELECT c_id FROM policyholders
                      WHERE upper(rtrim(c_city)) = upper(rtrim((SELECT a_city FROM agents WHERE a_id IS NOT NULL ORDER BY a_id LIMIT 1))))
GROUP BY p.policy_id, p.name, p.type
