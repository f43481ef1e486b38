SELECT card_id,
       coalesce(regexp_replace(list_filter(price_candidates, lambda x: regexp_matches(regexp_replace(x, '^\s+|\s+$', '', 'g'), '^[$€£]\s?[0-9]'))[1], '^\s+|\s+$', '', 'g'),
                CASE WHEN price_whole IS NOT NULL AND price_cents IS NOT NULL THEN '$' || price_whole || '.' || price_cents
                     WHEN price_whole IS NOT NULL THEN '$' || price_whole END) AS price_text
FROM card_fields
