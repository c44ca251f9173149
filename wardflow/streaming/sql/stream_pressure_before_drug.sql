-- Pressures below 65 with the drug starts of the following hour.
-- uses: pressure_points, drug_episodes
SELECT DISTINCT icustay_id, charttime, drug, starttime, value AS pressure
FROM pressure_points JOIN drug_episodes USING (icustay_id)
WHERE value < 65 AND drug <> 'vasopressor'
  AND starttime BETWEEN charttime AND charttime + INTERVAL 1 HOUR
