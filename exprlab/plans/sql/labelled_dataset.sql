SELECT sample_id, feature_id, value, class FROM dataset
