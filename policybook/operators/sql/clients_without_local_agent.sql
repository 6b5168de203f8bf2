SELECT c_id, c_name, c_city FROM policyholders
WHERE upper(rtrim(c_city)) NOT IN (SELECT upper(rtrim(a_city)) FROM agents)
