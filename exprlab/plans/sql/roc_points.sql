-- uses: curve_views
SELECT fold, threshold, fpr, tpr FROM roc
