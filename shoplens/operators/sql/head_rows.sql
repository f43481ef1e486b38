SELECT * FROM clean_store ORDER BY id LIMIT 10
