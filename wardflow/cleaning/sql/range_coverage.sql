-- Per range name, the items that it reaches or misses only by case or spacing.
SELECT level2, range_rows,
       (SELECT count(*) FROM d_items WHERE label = level2) AS item_count,
       EXISTS (SELECT 1 FROM d_items WHERE label = level2) AS matched,
       (SELECT coalesce(list(itemid ORDER BY itemid), []) FROM d_items
        WHERE label <> level2
          AND replace(lower(label), ' ', '') = replace(lower(level2), ' ', '')) AS near_miss_items
FROM (SELECT level2, count(*) AS range_rows FROM variable_ranges GROUP BY level2)
