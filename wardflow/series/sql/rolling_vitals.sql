-- The trailing six hours of each bedside measurement time.
-- uses: variable_readings
SELECT DISTINCT ON (icustay_id, variable, charttime) icustay_id, variable, charttime,
       count(*) OVER recent AS value_count, avg(value) OVER recent AS value_mean,
       min(value) OVER recent AS value_min, max(value) OVER recent AS value_max
FROM variable_readings
WHERE source = 'chart'
WINDOW recent AS (PARTITION BY icustay_id, variable ORDER BY epoch_us(charttime)
                  RANGE BETWEEN 21599999999 PRECEDING AND CURRENT ROW)
