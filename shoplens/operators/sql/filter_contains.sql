SELECT * FROM clean_store WHERE coalesce(regexp_matches(title, 'ssd|nvme', 'i'), false)
