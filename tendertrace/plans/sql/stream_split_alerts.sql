SELECT * EXCLUDE (combined_value, n_new) FROM split_pairs_after_insert WHERE n_new > 0
