-- Bedside and lab events with their variable and their value before and after cleaning.
-- uses: identified_chart_events, lab_events, ranged_items
SELECT source, row_id, subject_id, hadm_id, icustay_id, charttime, itemid, valueuom,
       label AS variable, e.value AS raw_value,
       label IS NOT NULL AND e.value IS NOT NULL
           AND (isnan(e.value) OR e.value NOT BETWEEN valid_low AND valid_high) AS replaced,
       CASE WHEN replaced THEN impute ELSE e.value END AS value
FROM (SELECT 'chart' AS source, * FROM identified_chart_events
      UNION ALL SELECT 'lab', NULL, * FROM lab_events) e
LEFT JOIN ranged_items USING (itemid)
