-- Numbered ventilation episodes per stay and clock hour of their start.
-- uses: ventilation_episodes
SELECT subject_id, hadm_id, icustay_id, date_trunc('hour', starttime) AS windowstart,
       date_trunc('hour', starttime) + INTERVAL 1 HOUR AS windowend, count(*) AS intervention_count
FROM ventilation_episodes WHERE ventnum IS NOT NULL GROUP BY ALL
