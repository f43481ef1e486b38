SELECT card_id, CASE WHEN regexp_full_match(regexp_replace(price_text, '[^0-9.]', '', 'g'), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DOUBLE) END AS price FROM card_fields
