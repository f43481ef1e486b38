SELECT * FROM clean_store WHERE category IS DISTINCT FROM 'laptops'
