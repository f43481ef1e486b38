SELECT id, source, category, title, price, rating, review_count, url, img_url, scraped_at FROM clean_store
