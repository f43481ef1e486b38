WITH t AS (SELECT least(4, count(DISTINCT price)) AS k,
         quantile_cont(price, 0.05) AS q5, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50,
         quantile_cont(price, 0.75) AS q75, quantile_cont(price, 0.95) AS q95,
         quantile_cont(price, 1.0) AS q100, quantile_cont(price, 1.0 / 3) AS q33, quantile_cont(price, 2.0 / 3) AS q67 FROM clean_store),
e AS (SELECT *, CASE k WHEN 1 THEN q100 WHEN 2 THEN q50 WHEN 3 THEN q33 ELSE q25 END AS e1,
         CASE k WHEN 2 THEN q100 WHEN 3 THEN q67 WHEN 4 THEN q50 END AS e2,
         CASE k WHEN 3 THEN q100 WHEN 4 THEN q75 END AS e3,
         CASE k WHEN 4 THEN q100 END AS e4 FROM t)
SELECT c.id, c.source, c.category, c.title, c.price, c.rating, c.review_count, c.url, c.img_url, c.scraped_at,
       coalesce(price > q50, false) AS expensive,
       coalesce(price > q5, false) AS price_q_5, coalesce(price > q25, false) AS price_q_25,
       coalesce(price > q50, false) AS price_q_50, coalesce(price > q75, false) AS price_q_75,
       coalesce(price > q95, false) AS price_q_95,
       CASE WHEN price IS NULL THEN NULL WHEN price <= e1 THEN 'Low' WHEN price <= e2 THEN 'Mid-Low'
            WHEN price <= e3 THEN 'Mid-High' WHEN price <= e4 THEN 'High' END AS price_group,
       CASE WHEN price < 50 THEN 'very_low' WHEN price > 5000 THEN 'very_high' ELSE 'normal' END AS price_flag,
       coalesce(price < q25 - 1.5 * (q75 - q25) OR price > q75 + 1.5 * (q75 - q25), false) AS outlier
FROM clean_store c, e
