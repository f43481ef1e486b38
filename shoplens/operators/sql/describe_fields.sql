SELECT 'price' AS field, count(CAST(price AS DOUBLE)) AS count, avg(CAST(price AS DOUBLE)) AS mean, stddev_samp(CAST(price AS DOUBLE)) AS std, min(CAST(price AS DOUBLE)) AS min,
       quantile_cont(CAST(price AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(price AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(price AS DOUBLE), 0.75) AS p75, max(CAST(price AS DOUBLE)) AS max
FROM clean_store
UNION ALL
SELECT 'rating' AS field, count(rating) AS count, avg(rating) AS mean, stddev_samp(rating) AS std, min(rating) AS min,
       quantile_cont(rating, 0.25) AS p25, quantile_cont(rating, 0.5) AS p50, quantile_cont(rating, 0.75) AS p75, max(rating) AS max
FROM clean_store
UNION ALL
SELECT 'review_count' AS field, count(CAST(review_count AS DOUBLE)) AS count, avg(CAST(review_count AS DOUBLE)) AS mean, stddev_samp(CAST(review_count AS DOUBLE)) AS std, min(CAST(review_count AS DOUBLE)) AS min,
       quantile_cont(CAST(review_count AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(review_count AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(review_count AS DOUBLE), 0.75) AS p75, max(CAST(review_count AS DOUBLE)) AS max
FROM clean_store
