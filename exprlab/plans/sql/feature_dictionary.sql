SELECT feature_id, feature_pos FROM dictionary
