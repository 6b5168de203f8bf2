SELECT l.request_id, a.a_id,
       CASE WHEN a.a_id IS NULL THEN 'NOT_FOUND'
            WHEN a.a_id IN (SELECT agent_id FROM policies_sold WHERE agent_id IS NOT NULL) THEN 'HAS_SALES'
            ELSE 'NO_SALES' END AS status
FROM lookups l
LEFT JOIN agents a ON upper(rtrim(l.name)) = upper(rtrim(a.a_name)) AND upper(rtrim(l.city)) = upper(rtrim(a.a_city))
