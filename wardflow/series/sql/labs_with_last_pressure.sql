-- Each lab draw with the last pressure of the four hours before it.
-- uses: lab_events, pressure_points
SELECT d.icustay_id, d.charttime, d.result_count, max(p.charttime) AS pressure_time,
       arg_max(p.value, p.charttime) AS pressure
FROM (SELECT icustay_id, charttime, count(*) AS result_count FROM lab_events GROUP BY ALL) d
LEFT JOIN pressure_points p
  ON p.icustay_id = d.icustay_id
 AND p.charttime BETWEEN d.charttime - INTERVAL 4 HOUR AND d.charttime
GROUP BY ALL
