-- The stays, variables and hours that get an estimate, with what was measured.
-- uses: hourly_grid_filled, cohort
SELECT icustay_id, variable, hour_in, subject_id % 5 = 0 AS held_out,
       CASE WHEN measured THEN value END AS observed
FROM hourly_grid_filled JOIN cohort USING (icustay_id)
WHERE variable IN ('Pulse rate', 'Mean arterial pressure', 'Breathing rate')
