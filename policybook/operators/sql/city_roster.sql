WITH a AS (SELECT upper(rtrim(a_city)) AS city, count(*) AS agents FROM agents GROUP BY 1),
     c AS (SELECT upper(rtrim(c_city)) AS city, count(*) AS clients FROM policyholders GROUP BY 1)
SELECT coalesce(a.city, c.city) AS city, coalesce(agents, 0) AS agents, coalesce(clients, 0) AS clients
FROM a FULL OUTER JOIN c ON a.city = c.city
