-- Numbered infusion episodes per drug, stay and clock hour of their start.
-- uses: drug_episodes
SELECT drug, subject_id, hadm_id, icustay_id, date_trunc('hour', starttime) AS windowstart,
       date_trunc('hour', starttime) + INTERVAL 1 HOUR AS windowend, count(*) AS intervention_count
FROM drug_episodes WHERE vasonum IS NOT NULL GROUP BY ALL
