SELECT a_id AS agents_id, a_name AS agents_name, a_city AS agents_city, a_zip AS agents_zip
FROM agents WHERE upper(rtrim(a_city)) = upper(rtrim((SELECT a_city FROM agents WHERE a_id IS NOT NULL ORDER BY a_id LIMIT 1)))
