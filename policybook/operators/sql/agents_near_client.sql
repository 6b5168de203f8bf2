SELECT a_id, a_name, a_city, a_zip FROM agents
WHERE upper(rtrim(a_city)) IN (
  SELECT upper(rtrim(c_city)) FROM policyholders
  WHERE upper(rtrim(c_name)) = upper(rtrim((SELECT c_name FROM policyholders WHERE c_id IS NOT NULL ORDER BY c_id LIMIT 1))))
