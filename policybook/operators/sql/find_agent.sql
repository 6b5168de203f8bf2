SELECT a_id, a_name, a_city, a_zip FROM agents
WHERE upper(rtrim(a_name)) = upper(rtrim((SELECT a_name FROM agents WHERE a_id IS NOT NULL ORDER BY a_id LIMIT 1)))
  AND upper(rtrim(a_city)) = upper(rtrim((SELECT a_city FROM agents WHERE a_id IS NOT NULL ORDER BY a_id LIMIT 1)))
