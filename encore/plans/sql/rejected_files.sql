SELECT feed, load_batch, reason, n_rows FROM rejected
