SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY id) AS rn FROM listing_records) WHERE rn = 1
