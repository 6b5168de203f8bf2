SELECT upper(rtrim(c_name)) AS c_name, upper(rtrim(c_city)) AS c_city, c_zip,
       count(*) AS clients, list_sort(list(c_id)) AS c_ids
FROM policyholders GROUP BY 1, 2, 3 HAVING count(*) >= 2
