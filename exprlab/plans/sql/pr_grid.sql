-- uses: curve_views
SELECT fold, grid_idx, recall, precision FROM pr_resampled
