SELECT id, source, category, title, price, CASE WHEN rating <> -1 THEN rating END AS rating,
       CASE WHEN review_count <> -1 THEN review_count END AS review_count, url, img_url, scraped_at
FROM clean_store
