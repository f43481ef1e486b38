WITH v AS (SELECT CAST(price AS DOUBLE) AS v FROM clean_store WHERE price IS NOT NULL AND NOT isnan(price)),
r AS (SELECT min(v) AS a0, max(v) AS b0, count(*) AS n FROM v),
b AS (SELECT CASE WHEN a0 = b0 THEN a0 - 0.5 ELSE a0 END AS a, CASE WHEN a0 = b0 THEN b0 + 0.5 ELSE b0 END AS b
      FROM r WHERE n > 0),
g AS (SELECT CAST(i AS INTEGER) AS bin, a + i * ((b - a) / 40) AS lower, a + (i + 1) * ((b - a) / 40) AS upper
      FROM b, range(40) AS t(i))
SELECT g.bin, g.lower, g.upper,
       (SELECT count(*) FROM v WHERE (v.v >= g.lower OR g.bin = 0) AND (v.v < g.upper OR g.bin = 39)) AS count
FROM g
