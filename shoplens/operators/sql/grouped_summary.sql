WITH m AS (SELECT category, price, CASE WHEN rating <> -1 THEN rating END AS rating,
                  CASE WHEN review_count <> -1 THEN review_count END AS review_count FROM clean_store)
SELECT category,
       count(price) AS price_count, avg(price) AS price_mean, min(price) AS price_min, max(price) AS price_max,
       quantile_cont(price, 0.5) AS price_median,
       count(rating) AS rating_count, avg(rating) AS rating_mean, min(rating) AS rating_min, max(rating) AS rating_max,
       quantile_cont(rating, 0.5) AS rating_median,
       count(review_count) AS review_count_count, avg(review_count) AS review_count_mean,
       min(review_count) AS review_count_min, max(review_count) AS review_count_max,
       quantile_cont(review_count, 0.5) AS review_count_median
FROM m WHERE category IS NOT NULL GROUP BY category
