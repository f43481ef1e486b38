SELECT id, price, CASE WHEN price < 50 THEN 'very_low' WHEN price > 5000 THEN 'very_high' ELSE 'normal' END AS price_flag
FROM clean_store
