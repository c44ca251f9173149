-- Whether each cohort hour is on ventilation and on vasopressors.
-- uses: cohort_hours, clipped_episodes
SELECT icustay_id, hour_in, treatment, EXISTS (
    SELECT 1 FROM clipped_episodes e
    WHERE e.icustay_id = h.icustay_id AND e.treatment = h.treatment
      AND starttime < intime + to_hours(hour_in + 1)
      AND (goes_on OR endtime > intime + to_hours(hour_in))
) AS is_on
FROM (SELECT *, unnest(['ventilation', 'vasopressor']) AS treatment FROM cohort_hours) h
