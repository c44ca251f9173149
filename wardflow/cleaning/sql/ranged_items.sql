-- Each item whose label names a range, with all five numbers of the least such range.
SELECT itemid, label, valid_low, valid_high, impute, outlier_low, outlier_high
FROM d_items JOIN variable_ranges ON level2 = label
QUALIFY row_number() OVER (
    PARTITION BY itemid ORDER BY valid_low, valid_high, impute, outlier_low, outlier_high) = 1
