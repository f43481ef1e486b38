SELECT id, source, category, title, price, CASE WHEN rating >= 0 THEN rating END AS rating,
       CASE WHEN review_count >= 0 THEN review_count END AS review_count, url, img_url, scraped_at
FROM clean_store
