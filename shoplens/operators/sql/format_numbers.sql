SELECT id, coalesce(format('{:,.2f}', price), '') AS price_text, coalesce(format('{:,.2f}', rating), '') AS rating_text,
       coalesce(format('{:,d}', review_count), '') AS review_count_text
FROM clean_store
