SELECT category, source,
       avg(price) AS avg_price, median(price) AS median_price, min(price) AS min_price, max(price) AS max_price,
       avg(rating) AS avg_rating, median(rating) AS median_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       avg(review_count) AS avg_review_count, quantile_cont(review_count, 0.5) AS median_review_count,
       min(review_count) AS min_review_count, max(review_count) AS max_review_count, count(title) AS count
FROM clean_store WHERE source IS NOT NULL AND category IN (SELECT category FROM clean_store WHERE category IS NOT NULL AND source IS NOT NULL
                    GROUP BY category HAVING count(DISTINCT source) >= 2)
GROUP BY category, source
