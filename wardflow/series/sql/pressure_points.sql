-- The lowest bedside mean arterial pressure of each stay and instant.
-- uses: variable_readings
SELECT icustay_id, charttime, min(value) AS value
FROM variable_readings
WHERE source = 'chart' AND variable = 'Mean arterial pressure'
GROUP BY ALL
