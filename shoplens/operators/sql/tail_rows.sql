SELECT * FROM (SELECT * FROM clean_store ORDER BY id DESC LIMIT 10) ORDER BY id
