-- What each crawl brought in, per shop, from the views shop_pages and layout_pages.
WITH pages AS (
  SELECT * FROM shop_pages UNION ALL SELECT * FROM layout_pages
), listings AS (
  SELECT page_id, price FROM extract_listings(TABLE(SELECT page_id, source, url, status, html FROM pages))
)
SELECT p.crawl_id, p.source, min(p.fetched_at) AS started_at, count(DISTINCT p.page_id) AS pages,
  count(DISTINCT CASE WHEN l.page_id IS NULL THEN p.page_id END) AS empty_pages,
  count(l.page_id) AS listings, count(l.price) AS priced_listings, median(l.price) AS median_price
FROM pages p LEFT JOIN listings l ON l.page_id = p.page_id
GROUP BY p.crawl_id, p.source
