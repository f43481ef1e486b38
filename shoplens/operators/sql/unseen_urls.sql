SELECT * FROM listing_records r
WHERE NOT EXISTS (SELECT 1 FROM raw_store s WHERE s.url IS NOT DISTINCT FROM r.url)
