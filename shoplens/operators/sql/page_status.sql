SELECT page_id, source,
       CASE WHEN status IS NOT NULL AND status <> 200 THEN 'error'
            WHEN source = 'marketa' AND (contains(html, 'Type the characters you see in this image')
                 OR contains(html, '/captcha/') OR contains(html, 'enter the characters as they are shown in the image'))
                 THEN 'challenge'
            WHEN source = 'bidlane' AND (contains(lower(html), 'detected unusual traffic')
                 OR contains(lower(html), 'please verify you are a human') OR contains(url, '/challenge?'))
                 THEN 'challenge'
            ELSE 'ok' END AS state
FROM shop_pages
