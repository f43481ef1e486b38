SELECT id, nullif(source, '') AS source, nullif(category, '') AS category, nullif(title, '') AS title, price, rating, review_count,
       nullif(url, '') AS url, nullif(img_url, '') AS img_url, scraped_at
FROM clean_store
