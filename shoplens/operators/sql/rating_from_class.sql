SELECT card_id, CASE WHEN regexp_extract(rating_class, 'rating-([0-9]+)', 1) <> ''
                     THEN TRY_CAST(regexp_extract(rating_class, 'rating-([0-9]+)', 1) AS INTEGER) END AS rating
FROM card_fields
