SELECT feature_id, n_above FROM prevalent
