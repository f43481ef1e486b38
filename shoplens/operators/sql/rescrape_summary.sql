WITH records AS (
  SELECT id, source, category, url, CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(review_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(review_count) AS BIGINT) ELSE TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(review_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(review_count) AS DOUBLE)) THEN TRY_CAST(trim(review_count) AS DOUBLE) END) AS BIGINT) END AS review_count, scraped_at
  FROM listing_records),
known AS (SELECT url, arg_max(coalesce(price, 'nan'::DOUBLE), id) AS old_price FROM raw_store WHERE url IS NOT NULL GROUP BY url)
SELECT lower(source) AS source, lower(category) AS category, count(*) AS records, count(known.url) AS repeated,
       count(*) FILTER (price IS NOT NULL AND NOT isnan(old_price) AND CAST(price AS REAL) <> CAST(old_price AS REAL)) AS price_changed
FROM records LEFT JOIN known USING (url) GROUP BY ALL
