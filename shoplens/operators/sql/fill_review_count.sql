SELECT id, coalesce(CASE WHEN regexp_full_match(trim(review_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(review_count) AS BIGINT) ELSE TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(review_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(review_count) AS DOUBLE)) THEN CAST(trim(review_count) AS DOUBLE) END) AS BIGINT) END, 0) AS review_count FROM listing_records
