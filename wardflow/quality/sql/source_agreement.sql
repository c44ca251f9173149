-- Bedside less lab means, over the clock hours of a stay that have both.
-- uses: variable_readings
WITH hours AS (
    SELECT source, variable, icustay_id, date_trunc('hour', charttime) AS start, avg(value) AS mean
    FROM variable_readings WHERE NOT replaced GROUP BY ALL
)
SELECT variable, count(*) AS hour_count, avg(lab.mean) AS lab_mean,
       avg(chart.mean - lab.mean) AS mean_difference,
       stddev_samp(chart.mean - lab.mean) AS difference_std
FROM hours chart JOIN hours lab USING (variable, icustay_id, start)
WHERE chart.source = 'chart' AND lab.source = 'lab'
GROUP BY variable
