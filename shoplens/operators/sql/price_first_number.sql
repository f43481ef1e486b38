SELECT card_id, CASE WHEN regexp_full_match(replace(regexp_extract(price_text, '[0-9,.]+'), ',', ''), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(replace(regexp_extract(price_text, '[0-9,.]+'), ',', '') AS DOUBLE) END AS price FROM card_fields
