-- Valid bedside readings inside their stay, in metric units, with their row_id.
-- uses: metric_values
SELECT c.row_id, c.subject_id, s.hadm_id, c.icustay_id, c.charttime, c.itemid,
       m.metric_value AS value, m.metric_unit AS valueuom
FROM chartevents c
JOIN icustays s
  ON s.icustay_id = c.icustay_id AND c.charttime >= s.intime AND c.charttime <= s.outtime
JOIN metric_values m
  ON m.typed IS NOT DISTINCT FROM c.value AND m.spelling IS NOT DISTINCT FROM c.valueuom
WHERE coalesce(c.error, 0) <> 1 AND c.valuenum IS NOT NULL
