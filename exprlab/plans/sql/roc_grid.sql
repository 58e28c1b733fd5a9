-- uses: curve_views
SELECT fold, grid_idx, fpr, tpr FROM roc_resampled
