WITH records AS (
  SELECT id, source, category, url, CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(review_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(review_count) AS BIGINT) ELSE TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(review_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(review_count) AS DOUBLE)) THEN TRY_CAST(trim(review_count) AS DOUBLE) END) AS BIGINT) END AS review_count, scraped_at
  FROM listing_records),
seen AS (
  SELECT id, url, CAST(CAST(price AS REAL) AS DOUBLE) AS price,
         coalesce(scraped_at, TIMESTAMP '2026-09-01 00:00:00') AS seen_at
  FROM (SELECT id, url, price, scraped_at FROM records UNION ALL SELECT id, url, price, scraped_at FROM raw_store
        UNION ALL SELECT id, url, price, scraped_at FROM clean_store)
  WHERE url IS NOT NULL AND price IS NOT NULL),
placed AS (
  SELECT *, lag(price) OVER w <> price AS changed, row_number() OVER w AS n, count(*) OVER (PARTITION BY url) AS total
  FROM seen WINDOW w AS (PARTITION BY url ORDER BY seen_at, id, price))
SELECT url, count(*) AS observations, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       max(price) FILTER (n = 1) AS first_price, max(price) FILTER (n = total) AS last_price,
       min(price) AS min_price, max(price) AS max_price, count(*) FILTER (changed) AS changes
FROM placed GROUP BY url
