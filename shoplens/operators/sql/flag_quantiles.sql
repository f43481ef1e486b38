WITH t AS (SELECT quantile_cont(price, 0.05) AS q5, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50,
                  quantile_cont(price, 0.75) AS q75, quantile_cont(price, 0.95) AS q95 FROM clean_store)
SELECT id, price, coalesce(price > q5, false) AS price_q_5, coalesce(price > q25, false) AS price_q_25,
       coalesce(price > q50, false) AS price_q_50, coalesce(price > q75, false) AS price_q_75,
       coalesce(price > q95, false) AS price_q_95
FROM clean_store, t
