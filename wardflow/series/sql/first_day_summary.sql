-- Each variable over each cohort stay's first 24 hours.
-- uses: variable_readings, cohort
SELECT icustay_id, variable, count(*) AS value_count, min(value) AS value_min,
       max(value) AS value_max, avg(value) AS value_mean,
       avg(value) FILTER (charttime = earliest) AS value_first,
       avg(value) FILTER (charttime = latest) AS value_last
FROM (SELECT *, min(charttime) OVER series AS earliest, max(charttime) OVER series AS latest
      FROM variable_readings JOIN cohort USING (icustay_id)
      WHERE charttime < intime + INTERVAL 24 HOUR
      WINDOW series AS (PARTITION BY icustay_id, variable))
GROUP BY ALL
