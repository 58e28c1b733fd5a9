SELECT sample_id, run_id, n_rows, n_nonzero, n_missing FROM universe
