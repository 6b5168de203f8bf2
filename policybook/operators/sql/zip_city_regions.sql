WITH RECURSIVE
e AS (
  SELECT DISTINCT upper(rtrim(a_city)) AS city, a_zip AS zip FROM agents
  UNION
  SELECT DISTINCT upper(rtrim(c_city)), c_zip FROM policyholders),
linked(city, other) AS (
  SELECT DISTINCT x.city, y.city FROM e x JOIN e y ON x.zip = y.zip
  UNION
  SELECT l.city, y.city FROM linked l JOIN e x ON x.city = l.other JOIN e y ON y.zip = x.zip),
region AS (
  SELECT l.city, min(e.zip) AS region_id FROM linked l JOIN e ON e.city = l.other GROUP BY l.city)
SELECT city, region_id, count(*) OVER (PARTITION BY region_id) AS region_cities FROM region
