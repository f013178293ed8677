SELECT * EXCLUDE (raised_by) FROM split_pairs_after_insert WHERE n_new > 0
