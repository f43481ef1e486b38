SELECT id, lower(source) AS source, lower(category) AS category FROM listing_records
