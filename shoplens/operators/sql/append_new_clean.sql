WITH c AS (SELECT id, source, category, title, price, rating, review_count, url, img_url, scraped_at FROM (
    SELECT id, lower(source) AS source, lower(category) AS category, title,
           CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price, CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(rating) AS DOUBLE)) THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating,
           coalesce(CASE WHEN regexp_full_match(trim(review_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(review_count) AS BIGINT) ELSE TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(review_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(review_count) AS DOUBLE)) THEN TRY_CAST(trim(review_count) AS DOUBLE) END) AS BIGINT) END, 0) AS review_count, url, img_url, scraped_at,
           row_number() OVER (PARTITION BY url ORDER BY id) AS rn
    FROM listing_records WHERE title IS NOT NULL AND price IS NOT NULL AND url IS NOT NULL) WHERE rn = 1)
SELECT * FROM c WHERE title IS NOT NULL AND price IS NOT NULL AND url IS NOT NULL
  AND url NOT IN (SELECT url FROM clean_store WHERE url IS NOT NULL)
