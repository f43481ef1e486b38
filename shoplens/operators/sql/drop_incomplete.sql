SELECT * FROM listing_records WHERE title IS NOT NULL AND price IS NOT NULL AND url IS NOT NULL
