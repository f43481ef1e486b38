SELECT card_id, CASE WHEN regexp_full_match(regexp_extract(regexp_replace(rating_text, '^\s+|\s+$', '', 'g'), '^[0-9.]+'), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(regexp_replace(rating_text, '^\s+|\s+$', '', 'g'), '^[0-9.]+') AS DOUBLE) END AS rating FROM card_fields
