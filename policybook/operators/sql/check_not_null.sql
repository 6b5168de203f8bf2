SELECT 'policy_catalog' AS table_name, CAST(policy_id AS BIGINT) AS row_key, 'policy_id' AS column_name, 'NOT_NULL' AS rule FROM policy_catalog WHERE policy_id IS NULL
UNION ALL
SELECT 'policy_catalog' AS table_name, CAST(policy_id AS BIGINT) AS row_key, 'name' AS column_name, 'NOT_NULL' AS rule FROM policy_catalog WHERE name IS NULL
UNION ALL
SELECT 'policy_catalog' AS table_name, CAST(policy_id AS BIGINT) AS row_key, 'type' AS column_name, 'NOT_NULL' AS rule FROM policy_catalog WHERE type IS NULL
UNION ALL
SELECT 'policy_catalog' AS table_name, CAST(policy_id AS BIGINT) AS row_key, 'commission_percentage' AS column_name, 'NOT_NULL' AS rule FROM policy_catalog WHERE commission_percentage IS NULL
UNION ALL
SELECT 'agents' AS table_name, CAST(a_id AS BIGINT) AS row_key, 'a_id' AS column_name, 'NOT_NULL' AS rule FROM agents WHERE a_id IS NULL
UNION ALL
SELECT 'agents' AS table_name, CAST(a_id AS BIGINT) AS row_key, 'a_name' AS column_name, 'NOT_NULL' AS rule FROM agents WHERE a_name IS NULL
UNION ALL
SELECT 'agents' AS table_name, CAST(a_id AS BIGINT) AS row_key, 'a_city' AS column_name, 'NOT_NULL' AS rule FROM agents WHERE a_city IS NULL
UNION ALL
SELECT 'agents' AS table_name, CAST(a_id AS BIGINT) AS row_key, 'a_zip' AS column_name, 'NOT_NULL' AS rule FROM agents WHERE a_zip IS NULL
UNION ALL
SELECT 'policyholders' AS table_name, CAST(c_id AS BIGINT) AS row_key, 'c_id' AS column_name, 'NOT_NULL' AS rule FROM policyholders WHERE c_id IS NULL
UNION ALL
SELECT 'policyholders' AS table_name, CAST(c_id AS BIGINT) AS row_key, 'c_name' AS column_name, 'NOT_NULL' AS rule FROM policyholders WHERE c_name IS NULL
UNION ALL
SELECT 'policyholders' AS table_name, CAST(c_id AS BIGINT) AS row_key, 'c_city' AS column_name, 'NOT_NULL' AS rule FROM policyholders WHERE c_city IS NULL
UNION ALL
SELECT 'policyholders' AS table_name, CAST(c_id AS BIGINT) AS row_key, 'c_zip' AS column_name, 'NOT_NULL' AS rule FROM policyholders WHERE c_zip IS NULL
UNION ALL
SELECT 'policies_sold' AS table_name, CAST(purchase_id AS BIGINT) AS row_key, 'purchase_id' AS column_name, 'NOT_NULL' AS rule FROM policies_sold WHERE purchase_id IS NULL
UNION ALL
SELECT 'policies_sold' AS table_name, CAST(purchase_id AS BIGINT) AS row_key, 'date_purchased' AS column_name, 'NOT_NULL' AS rule FROM policies_sold WHERE date_purchased IS NULL
UNION ALL
SELECT 'policies_sold' AS table_name, CAST(purchase_id AS BIGINT) AS row_key, 'amount' AS column_name, 'NOT_NULL' AS rule FROM policies_sold WHERE amount IS NULL
