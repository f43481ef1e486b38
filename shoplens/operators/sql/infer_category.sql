WITH m AS (
  SELECT r.id, arg_min(c.category, c.position) AS inferred
  FROM listing_records r JOIN shop_catalog c ON r.source = c.source AND contains(r.url, c.path)
  WHERE r.category IS NULL OR r.category = ''
  GROUP BY r.id)
SELECT r.id, r.source, r.url,
       CASE WHEN r.category IS NULL OR r.category = '' THEN m.inferred ELSE r.category END AS category
FROM listing_records r LEFT JOIN m ON r.id = m.id
