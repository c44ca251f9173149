-- Mean arterial pressure in the two hours before and after each drug start.
-- uses: drug_episodes, variable_readings
SELECT s.icustay_id, drug, starttime,
       count(*) FILTER (charttime < starttime) AS count_before,
       avg(value) FILTER (charttime < starttime) AS mean_before,
       count(*) FILTER (charttime >= starttime) AS count_after,
       avg(value) FILTER (charttime >= starttime) AS mean_after
FROM (SELECT DISTINCT icustay_id, drug, starttime FROM drug_episodes) s
LEFT JOIN (SELECT * FROM variable_readings
           WHERE source = 'chart' AND variable = 'Mean arterial pressure') r
  ON r.icustay_id = s.icustay_id
 AND charttime >= starttime - INTERVAL 2 HOUR AND charttime < starttime + INTERVAL 2 HOUR
GROUP BY ALL
