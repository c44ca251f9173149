-- Whether each cohort stay was ventilated.
-- uses: cohort, ventilation_episodes
SELECT icustay_id, icustay_id IN (SELECT icustay_id FROM ventilation_episodes) AS treated
FROM cohort
