SELECT card_id,
       CASE WHEN price_whole IS NULL OR price_whole = '' THEN NULL
            ELSE CASE WHEN regexp_full_match((regexp_replace(replace(price_whole, ',', ''), '^\s+|\s+$', '', 'g') || '.' || regexp_replace(regexp_replace(coalesce(price_cents, '00'), '^\s+|\s+$', '', 'g'), '^\.+', '')), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST((regexp_replace(replace(price_whole, ',', ''), '^\s+|\s+$', '', 'g') || '.' || regexp_replace(regexp_replace(coalesce(price_cents, '00'), '^\s+|\s+$', '', 'g'), '^\.+', '')) AS DOUBLE) END END AS price
FROM card_fields
