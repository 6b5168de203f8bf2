SELECT a_id AS agents_id, a_name AS agents_name, a_city AS agents_city, a_zip AS agents_zip FROM agents
