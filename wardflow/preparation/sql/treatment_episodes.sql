-- The episodes of all ten treatments.
-- uses: drug_episodes, ventilation_episodes
SELECT drug AS treatment, subject_id, hadm_id, icustay_id, vasonum AS episode_no, starttime, endtime
FROM drug_episodes
UNION ALL
SELECT 'ventilation', * FROM ventilation_episodes
