WITH pairs AS (
  SELECT a_zip AS zip, upper(rtrim(a_city)) AS city FROM agents
  UNION ALL
  SELECT c_zip, upper(rtrim(c_city)) FROM policyholders)
SELECT zip, count(DISTINCT city) AS city_count, list_sort(list(DISTINCT city)) AS cities, count(*) AS row_count
FROM pairs GROUP BY zip HAVING count(DISTINCT city) >= 2
