SELECT * FROM clean_store WHERE price >= 5000
