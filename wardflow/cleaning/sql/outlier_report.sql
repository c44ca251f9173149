-- Per item with a range, the readings that cleaning replaces, by cause.
-- uses: chart_events, ranged_items
SELECT itemid, label, count(icustay_id) AS reading_count,
       count(icustay_id) - count(value) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (value < valid_low) AS low_count,
       count(*) FILTER (NOT isnan(value) AND value >= valid_low AND value > valid_high)
           AS high_count,
       (nan_count + low_count + high_count) / nullif(reading_count, 0) AS replaced_share
FROM ranged_items LEFT JOIN chart_events USING (itemid)
GROUP BY itemid, label
