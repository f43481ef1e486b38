WITH seen AS (
  SELECT url, coalesce(scraped_at, TIMESTAMP '2026-09-01 00:00:00') AS seen_at, true AS incoming, id, lower(source) AS source,
         lower(category) AS category, title,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(rating) AS DOUBLE)) THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating,
         coalesce(CASE WHEN regexp_full_match(trim(review_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(review_count) AS BIGINT) ELSE TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(review_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(review_count) AS DOUBLE)) THEN TRY_CAST(trim(review_count) AS DOUBLE) END) AS BIGINT) END, 0) AS review_count, img_url
  FROM listing_records WHERE title IS NOT NULL AND price IS NOT NULL AND url IS NOT NULL
  UNION ALL
  SELECT url, coalesce(scraped_at, TIMESTAMP '2026-09-01 00:00:00'), false, id, source, category, title, price, rating, review_count, img_url
  FROM clean_store),
counted AS (
  SELECT url, seen_at, row(source, category, title, CAST(CAST(price AS REAL) AS DOUBLE), CAST(CAST(rating AS REAL) AS DOUBLE), review_count, img_url) AS state,
         source, category, title, CAST(CAST(price AS REAL) AS DOUBLE) AS price, CAST(CAST(rating AS REAL) AS DOUBLE) AS rating, review_count, img_url
  FROM seen WHERE price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url, seen_at ORDER BY incoming DESC, id DESC) = 1),
changed AS (
  SELECT * FROM counted
  QUALIFY lag(state) OVER (PARTITION BY url ORDER BY seen_at) IS DISTINCT FROM state)
SELECT url, seen_at AS valid_from, lead(seen_at) OVER (PARTITION BY url ORDER BY seen_at) AS valid_to,
       source, category, title, price, rating, review_count, img_url
FROM changed
