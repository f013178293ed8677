SELECT * FROM split_purchase_pairs WHERE combined_value > 10000
