-- Distinct positive lab results per stay, from six hours before it, in metric units.
-- uses: metric_values
SELECT s.subject_id, s.hadm_id, s.icustay_id, l.charttime, l.itemid,
       m.metric_value AS value, m.metric_unit AS valueuom
FROM labevents l
JOIN icustays s
  ON s.hadm_id = l.hadm_id AND l.charttime + INTERVAL 6 HOUR >= s.intime
 AND l.charttime <= s.outtime
JOIN metric_values m
  ON m.typed IS NOT DISTINCT FROM l.value AND m.spelling IS NOT DISTINCT FROM l.valueuom
WHERE l.valuenum > 0 AND NOT isnan(l.valuenum)
GROUP BY ALL
