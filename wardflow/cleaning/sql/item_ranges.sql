-- Items with their valid range; the highest id of each label is marked.
-- uses: ranged_items
SELECT itemid, label, valid_low, valid_high, impute,
       itemid = max(itemid) OVER (PARTITION BY label) AS is_label_pick
FROM ranged_items
