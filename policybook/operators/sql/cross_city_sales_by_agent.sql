SELECT a.a_id, count(*) AS sales,
       count(*) FILTER (WHERE upper(rtrim(c.c_city)) <> upper(rtrim(a.a_city))) AS cross_city_sales,
       CAST(count(*) FILTER (WHERE upper(rtrim(c.c_city)) <> upper(rtrim(a.a_city))) AS DOUBLE) / count(*) AS cross_city_share
FROM (SELECT DISTINCT * FROM policies_sold) s
JOIN agents a ON a.a_id = s.agent_id
JOIN policyholders c ON c.c_id = s.client_id
GROUP BY a.a_id
