SELECT * FROM clean_store WHERE abs(price - 49.99) < 0.0001
