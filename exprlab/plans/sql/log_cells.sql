SELECT sample_id, feature_id, value FROM logged
