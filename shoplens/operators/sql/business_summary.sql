SELECT count(*) AS total_products,
       CAST(coalesce(sum(review_count) FILTER (WHERE review_count >= 0), 0) AS BIGINT) AS total_reviews,
       count(*) FILTER (WHERE review_count > 0) AS products_with_reviews
FROM clean_store
