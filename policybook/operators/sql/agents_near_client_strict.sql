SELECT a_id, a_name, a_city, a_zip FROM agents
WHERE upper(rtrim(a_city)) = (
  SELECT upper(rtrim(c_city)) FROM policyholders
  WHERE upper(rtrim(c_name)) = (
    SELECT k FROM (SELECT upper(rtrim(c_name)) AS k, count(*) AS n, min(c_id) AS c_id FROM policyholders GROUP BY 1)
    WHERE n = 1 ORDER BY c_id LIMIT 1))
