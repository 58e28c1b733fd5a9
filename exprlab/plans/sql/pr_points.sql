-- uses: curve_views
SELECT fold, threshold, precision, recall FROM pr
