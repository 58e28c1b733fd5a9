SELECT sample_id, label, class FROM labels
