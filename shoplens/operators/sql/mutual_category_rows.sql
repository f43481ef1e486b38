SELECT * FROM clean_store WHERE category IN (SELECT category FROM clean_store WHERE category IS NOT NULL AND source IS NOT NULL
                    GROUP BY category HAVING count(DISTINCT source) >= 2)
