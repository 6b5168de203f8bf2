SELECT c_id AS clients_id, c_name AS clients_name, c_city AS clients_city, c_zip AS clients_zip
FROM policyholders WHERE upper(rtrim(c_city)) = upper(rtrim((SELECT a_city FROM agents WHERE a_id IS NOT NULL ORDER BY a_id LIMIT 1)))
