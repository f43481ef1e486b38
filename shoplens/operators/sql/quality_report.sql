WITH p AS (SELECT quantile_cont(price, 0.99) AS p99 FROM raw_store)
SELECT count(*) AS total_rows, count(*) - count(title) AS missing_titles, count(*) - count(price) AS missing_prices,
       count(*) - count(url) AS missing_urls, count(*) - count(rating) AS missing_ratings,
       count(*) - count(DISTINCT url) AS duplicate_urls, count(*) FILTER (WHERE price < 0) AS negative_prices,
       count(*) FILTER (WHERE price > p99) AS outlier_prices
FROM raw_store, p
