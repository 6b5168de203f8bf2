WITH pc AS (SELECT DISTINCT policy_id, upper(rtrim(name)) AS name, upper(rtrim(type)) AS type, commission_percentage FROM policy_catalog),
pcj AS (SELECT *, CASE WHEN policy_id IS NULL OR name IS NULL OR type IS NULL OR commission_percentage IS NULL THEN 'NOT_NULL' WHEN length(name) > 50 OR length(type) > 50 THEN 'DOMAIN'
    WHEN policy_id IN (SELECT policy_id FROM pc WHERE policy_id IS NOT NULL GROUP BY policy_id HAVING count(*) >= 2) THEN 'PRIMARY_KEY' END AS rule FROM pc),
ag AS (SELECT DISTINCT a_id, upper(rtrim(a_name)) AS a_name, upper(rtrim(a_city)) AS a_city, a_zip FROM agents),
agj AS (SELECT *, CASE WHEN a_id IS NULL OR a_name IS NULL OR a_city IS NULL OR a_zip IS NULL THEN 'NOT_NULL' WHEN length(a_name) > 50 OR length(a_city) > 50 THEN 'DOMAIN'
    WHEN a_id IN (SELECT a_id FROM ag WHERE a_id IS NOT NULL GROUP BY a_id HAVING count(*) >= 2) THEN 'PRIMARY_KEY' END AS rule FROM ag),
cl AS (SELECT DISTINCT c_id, upper(rtrim(c_name)) AS c_name, upper(rtrim(c_city)) AS c_city, c_zip FROM policyholders),
clj AS (SELECT *, CASE WHEN c_id IS NULL OR c_name IS NULL OR c_city IS NULL OR c_zip IS NULL THEN 'NOT_NULL' WHEN length(c_name) > 50 OR length(c_city) > 50 THEN 'DOMAIN'
    WHEN c_id IN (SELECT c_id FROM cl WHERE c_id IS NOT NULL GROUP BY c_id HAVING count(*) >= 2) THEN 'PRIMARY_KEY' END AS rule FROM cl),
ps AS (SELECT DISTINCT * FROM policies_sold),
psj AS (SELECT *, CASE WHEN purchase_id IS NULL OR date_purchased IS NULL OR amount IS NULL THEN 'NOT_NULL'
    WHEN purchase_id IN (SELECT purchase_id FROM ps WHERE purchase_id IS NOT NULL GROUP BY purchase_id HAVING count(*) >= 2) THEN 'PRIMARY_KEY'
    WHEN (agent_id IS NOT NULL AND agent_id NOT IN (SELECT a_id FROM agj WHERE rule IS NULL))
      OR (client_id IS NOT NULL AND client_id NOT IN (SELECT c_id FROM clj WHERE rule IS NULL))
      OR (policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM pcj WHERE rule IS NULL)) THEN 'FOREIGN_KEY' END AS rule FROM ps)
SELECT 'policy_catalog' AS table_name, (SELECT count(*) FROM policy_catalog) AS rows_read, count(*) FILTER (WHERE rule IS NULL) AS rows_loaded, count(*) FILTER (WHERE rule IS NOT NULL) AS rows_quarantined FROM pcj
UNION ALL
SELECT 'agents' AS table_name, (SELECT count(*) FROM agents) AS rows_read, count(*) FILTER (WHERE rule IS NULL) AS rows_loaded, count(*) FILTER (WHERE rule IS NOT NULL) AS rows_quarantined FROM agj
UNION ALL
SELECT 'policyholders' AS table_name, (SELECT count(*) FROM policyholders) AS rows_read, count(*) FILTER (WHERE rule IS NULL) AS rows_loaded, count(*) FILTER (WHERE rule IS NOT NULL) AS rows_quarantined FROM clj
UNION ALL
SELECT 'policies_sold' AS table_name, (SELECT count(*) FROM policies_sold) AS rows_read, count(*) FILTER (WHERE rule IS NULL) AS rows_loaded, count(*) FILTER (WHERE rule IS NOT NULL) AS rows_quarantined FROM psj
