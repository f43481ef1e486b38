WITH rows AS (
  SELECT * FROM clean_store WHERE source IS NOT NULL AND category IN (
    SELECT category FROM clean_store WHERE category IS NOT NULL AND source IS NOT NULL
    GROUP BY category HAVING count(DISTINCT source) >= 2)),
vals AS (SELECT category, source, 'price' AS field, CAST(price AS DOUBLE) AS v FROM rows
UNION ALL
SELECT category, source, 'rating' AS field, CAST(rating AS DOUBLE) AS v FROM rows
UNION ALL
SELECT category, source, 'review_count' AS field, CAST(review_count AS DOUBLE) AS v FROM rows),
q AS (SELECT category, source, field, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3
      FROM vals GROUP BY category, source, field HAVING count(v) > 0)
SELECT q.category, q.source, q.field, q.n, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN vals USING (category, source, field)
GROUP BY q.category, q.source, q.field, q.n, q.q1, q.median, q.q3
