SELECT card_id, CASE source WHEN 'marketa' THEN 'https://www.marketa.example' || href
                            WHEN 'circuitdepot' THEN 'https://www.circuitdepot.example' || href
                            ELSE href END AS url
FROM card_fields
