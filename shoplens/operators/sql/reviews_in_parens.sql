SELECT card_id, CASE WHEN regexp_extract(reviews_text, '\(([0-9,]+)\)', 1) <> ''
                     THEN TRY_CAST(replace(regexp_extract(reviews_text, '\(([0-9,]+)\)', 1), ',', '') AS BIGINT) END
                AS review_count
FROM card_fields
