SELECT sample_id, class, score, prediction, fold FROM scored
