-- The cohort's readings per stay, variable and hour since ICU admission.
-- uses: variable_readings, cohort
SELECT icustay_id, variable, greatest(date_sub('hour', intime, charttime), 0) AS hour_in,
       count(*) AS value_count, avg(value) AS value_mean, stddev_samp(value) AS value_std
FROM variable_readings JOIN cohort USING (icustay_id)
GROUP BY ALL
