WITH records AS (
  SELECT id, source, category, url, CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(review_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(review_count) AS BIGINT) ELSE TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(review_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(review_count) AS DOUBLE)) THEN TRY_CAST(trim(review_count) AS DOUBLE) END) AS BIGINT) END AS review_count, scraped_at
  FROM listing_records),
seen AS (
  SELECT id, lower(source) AS source, lower(category) AS category, url, price, review_count,
         coalesce(scraped_at, TIMESTAMP '2026-09-01 00:00:00') AS seen_at
  FROM (SELECT * FROM records UNION ALL SELECT id, source, category, url, price, review_count, scraped_at FROM raw_store)),
latest AS (
  SELECT *, CAST(date_trunc('week', seen_at) AS DATE) AS week FROM seen
  WHERE url IS NOT NULL AND source IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date_trunc('week', seen_at), url ORDER BY seen_at DESC, id DESC) = 1),
weeks AS (
  SELECT week, category, source, count(*) AS listings, avg(price) AS mean_price, median(price) AS median_price,
         avg(review_count) FILTER (review_count >= 0) AS mean_review_count
  FROM latest GROUP BY ALL)
SELECT w.*, b.median_price AS previous_median_price
FROM weeks w LEFT JOIN weeks b ON b.week = w.week - 7 AND b.category = w.category AND b.source = w.source
