-- Each variable on and off mechanical ventilation.
-- uses: variable_readings, ventilation_episodes
SELECT variable, ventilated, count(*) AS reading_count, count(DISTINCT icustay_id) AS stay_count,
       avg(value) AS value_mean
FROM (SELECT *, EXISTS (SELECT 1 FROM ventilation_episodes v WHERE v.icustay_id = r.icustay_id
                        AND starttime <= charttime AND endtime > charttime) AS ventilated
      FROM variable_readings r)
GROUP BY ALL
