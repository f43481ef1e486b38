WITH c AS (
  SELECT id, source, category, title, CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price, CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(rating) AS DOUBLE)) THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(trim(review_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(review_count) AS BIGINT) ELSE TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(review_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(review_count) AS DOUBLE)) THEN TRY_CAST(trim(review_count) AS DOUBLE) END) AS BIGINT) END AS review_count, url, img_url,
         coalesce(scraped_at, TIMESTAMP '2026-09-01 00:00:00') AS scraped_at,
         row_number() OVER (PARTITION BY url ORDER BY id) AS rn
  FROM listing_records)
SELECT * EXCLUDE (rn) FROM c
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM raw_store s WHERE s.url IS NOT DISTINCT FROM c.url)
