WITH c AS (
  SELECT id, source, category, title, price, rating, review_count, url FROM (
    SELECT id, lower(source) AS source, lower(category) AS category, title,
           CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price, CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(rating) AS DOUBLE)) THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating,
           coalesce(CASE WHEN regexp_full_match(trim(review_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(review_count) AS BIGINT) ELSE TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(review_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(review_count) AS DOUBLE)) THEN TRY_CAST(trim(review_count) AS DOUBLE) END) AS BIGINT) END, 0) AS review_count, url,
           row_number() OVER (PARTITION BY url ORDER BY id) AS rn
    FROM listing_records WHERE title IS NOT NULL AND price IS NOT NULL AND url IS NOT NULL) WHERE rn = 1)
SELECT category, source,
       avg(price) AS avg_price, median(price) AS median_price, min(price) AS min_price, max(price) AS max_price,
       avg(rating) AS avg_rating, median(rating) AS median_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       avg(review_count) AS avg_review_count, quantile_cont(review_count, 0.5) AS median_review_count,
       min(review_count) AS min_review_count, max(review_count) AS max_review_count, count(title) AS count
FROM c WHERE source IS NOT NULL AND category IN (
  SELECT category FROM c WHERE category IS NOT NULL AND source IS NOT NULL GROUP BY category HAVING count(DISTINCT source) >= 2)
GROUP BY category, source
