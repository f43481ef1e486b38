SELECT * FROM clean_store WHERE price >= 100 AND price <= 500
