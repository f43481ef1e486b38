SELECT card_id, CASE WHEN reviews_text IS NULL THEN NULL
                     WHEN regexp_full_match(regexp_replace(replace(regexp_replace(regexp_replace(reviews_text, '^\s+|\s+$', '', 'g'), '^[()]+|[()]+$', '', 'g'), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(regexp_replace(replace(regexp_replace(regexp_replace(reviews_text, '^\s+|\s+$', '', 'g'), '^[()]+|[()]+$', '', 'g'), ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT), 0)
                     ELSE 0 END AS review_count
FROM card_fields
