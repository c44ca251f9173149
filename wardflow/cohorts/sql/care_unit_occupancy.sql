-- Stays present, and those ventilated, per care unit at every full hour.
SELECT first_careunit, census_time, count(DISTINCT s.icustay_id) AS stay_count,
       count(DISTINCT v.icustay_id) AS ventilated_count
FROM (SELECT *, unnest(range(date_trunc('hour', intime), outtime, INTERVAL 1 HOUR)) AS census_time
      FROM icustays WHERE outtime > intime) s
LEFT JOIN ventilation_durations v
  ON v.icustay_id = s.icustay_id AND v.starttime <= census_time AND v.endtime > census_time
WHERE census_time >= intime
GROUP BY ALL
