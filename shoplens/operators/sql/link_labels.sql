WITH l AS (SELECT id, url, CASE WHEN length(url) > 60 THEN substring(url, 1, 60) || '...' ELSE url END AS label
           FROM clean_store)
SELECT id, '<a href="' || replace(replace(replace(replace(url, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')
           || '" target="_blank" rel="noopener" class="url-link">'
           || replace(replace(replace(replace(label, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')
           || '</a>' AS link
FROM l
