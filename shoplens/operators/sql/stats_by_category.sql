SELECT category, 'price' AS field, count(price) AS count, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75, max(price) AS max, quantile_cont(price, 0.5) AS median
FROM (SELECT source, category, price, CASE WHEN rating >= 0 THEN rating END AS rating, CASE WHEN review_count >= 0 THEN CAST(review_count AS DOUBLE) END AS review_count FROM clean_store) m WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT category, 'rating' AS field, count(rating) AS count, avg(rating) AS mean, stddev_samp(rating) AS std, min(rating) AS min,
       quantile_cont(rating, 0.25) AS p25, quantile_cont(rating, 0.5) AS p50, quantile_cont(rating, 0.75) AS p75, max(rating) AS max, quantile_cont(rating, 0.5) AS median
FROM (SELECT source, category, price, CASE WHEN rating >= 0 THEN rating END AS rating, CASE WHEN review_count >= 0 THEN CAST(review_count AS DOUBLE) END AS review_count FROM clean_store) m WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT category, 'review_count' AS field, count(review_count) AS count, avg(review_count) AS mean, stddev_samp(review_count) AS std, min(review_count) AS min,
       quantile_cont(review_count, 0.25) AS p25, quantile_cont(review_count, 0.5) AS p50, quantile_cont(review_count, 0.75) AS p75, max(review_count) AS max, quantile_cont(review_count, 0.5) AS median
FROM (SELECT source, category, price, CASE WHEN rating >= 0 THEN rating END AS rating, CASE WHEN review_count >= 0 THEN CAST(review_count AS DOUBLE) END AS review_count FROM clean_store) m WHERE category IS NOT NULL GROUP BY category
