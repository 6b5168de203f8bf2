SELECT a_id, a_name, a_city FROM agents
WHERE a_id NOT IN (SELECT agent_id FROM policies_sold WHERE agent_id IS NOT NULL)
