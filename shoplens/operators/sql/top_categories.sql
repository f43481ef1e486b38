WITH cmp AS (SELECT category, count(title) AS n FROM clean_store WHERE source IS NOT NULL AND category IN (SELECT category FROM clean_store WHERE category IS NOT NULL AND source IS NOT NULL
                    GROUP BY category HAVING count(DISTINCT source) >= 2) GROUP BY category, source),
tot AS (SELECT category, CAST(sum(n) AS BIGINT) AS total_count FROM cmp GROUP BY category)
SELECT category, total_count, CAST(row_number() OVER (ORDER BY total_count DESC, category) AS INTEGER) AS rank
FROM tot ORDER BY total_count DESC, category LIMIT 7
