WITH records AS (
  SELECT id, url, title IS NULL OR price IS NULL OR url IS NULL AS incomplete,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price
  FROM listing_records),
firsts AS (SELECT url, min(id) AS id FROM records WHERE NOT incomplete GROUP BY url),
stored AS (SELECT url, min(id) AS id FROM clean_store GROUP BY url),
traced AS (
  SELECT r.id, r.url,
         CASE WHEN r.incomplete THEN 'incomplete' WHEN r.id > f.id THEN 'repeated' WHEN s.id IS NOT NULL THEN 'known'
              WHEN r.price IS NULL THEN 'unreadable price' ELSE 'stored' END AS outcome
  FROM records r LEFT JOIN firsts f ON f.url = r.url LEFT JOIN stored s ON s.url = r.url),
raw_rows AS (
  SELECT url, min(id) AS id FROM raw_store GROUP BY url
  UNION ALL
  SELECT url, min(id) FROM listing_records r
  WHERE NOT EXISTS (SELECT 1 FROM raw_store s WHERE s.url IS NOT DISTINCT FROM r.url) GROUP BY url),
clean_rows AS (SELECT url, id FROM stored UNION ALL SELECT url, id FROM traced WHERE outcome = 'stored')
SELECT t.id, r.id AS raw_id, c.id AS clean_id, t.outcome
FROM traced t JOIN raw_rows r ON r.url IS NOT DISTINCT FROM t.url LEFT JOIN clean_rows c ON c.url = t.url
