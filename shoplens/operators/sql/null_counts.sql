WITH m AS (SELECT *, CASE WHEN rating >= 0 THEN rating END AS r, CASE WHEN review_count >= 0 THEN review_count END AS rc
           FROM clean_store)
SELECT 'id' AS column_name, count(*) - count(id) AS null_count FROM m
UNION ALL SELECT 'source', count(*) - count(source) FROM m
UNION ALL SELECT 'category', count(*) - count(category) FROM m
UNION ALL SELECT 'title', count(*) - count(title) FROM m
UNION ALL SELECT 'price', count(*) - count(price) FROM m
UNION ALL SELECT 'rating', count(*) - count(r) FROM m
UNION ALL SELECT 'review_count', count(*) - count(rc) FROM m
UNION ALL SELECT 'url', count(*) - count(url) FROM m
UNION ALL SELECT 'img_url', count(*) - count(img_url) FROM m
UNION ALL SELECT 'scraped_at', count(*) - count(scraped_at) FROM m
