WITH t AS (SELECT quantile_cont(price, 0.5) AS m FROM clean_store)
SELECT id, price, coalesce(price > m, false) AS expensive FROM clean_store, t
