-- Each stay's bedside variables, weighted by the time to the next point, up to four hours.
-- uses: variable_readings
SELECT icustay_id, variable, count(*) AS point_count, sum(least(gap, 4)) AS hours_covered,
       sum(least(gap, 4) * value) / nullif(hours_covered, 0) AS weighted_mean,
       max(gap) AS longest_gap_hours
FROM (SELECT icustay_id, variable, avg(value) AS value,
             (epoch_us(lead(charttime, 1, outtime) OVER series) - epoch_us(charttime)) / 3.6e9
                 AS gap
      FROM variable_readings JOIN icustays USING (icustay_id)
      WHERE source = 'chart'
      GROUP BY icustay_id, variable, charttime, outtime
      WINDOW series AS (PARTITION BY icustay_id, variable ORDER BY charttime))
GROUP BY icustay_id, variable
