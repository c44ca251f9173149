-- Per stay, the first creatinine rise of 0.3 within 48 hours, and the peak.
-- uses: variable_readings
WITH results AS (
    SELECT * FROM variable_readings
    WHERE source = 'lab' AND variable = 'Serum creatinine' AND NOT replaced
), instants AS (
    SELECT r.icustay_id, r.charttime, max(r.value) AS high, min(b.value) AS low,
           round(high - low, 6) >= 0.3::DOUBLE AS rises
    FROM results r
    LEFT JOIN results b ON b.icustay_id = r.icustay_id
                       AND b.charttime >= r.charttime - INTERVAL 48 HOUR
                       AND b.charttime < r.charttime
    GROUP BY r.icustay_id, r.charttime
)
SELECT icustay_id, min(charttime) FILTER (rises) AS onset_time,
       arg_min(high, charttime) FILTER (rises) AS onset_value,
       arg_min(low, charttime) FILTER (rises) AS baseline, max(high) AS peak_value
FROM instants GROUP BY icustay_id
