-- The hours that get a warning, and whether the first vasopressor follows within four hours.
-- uses: cohort_hours, drug_episodes
SELECT icustay_id, hour_in, subject_id % 5 = 0 AS held_out,
       coalesce(onset <= intime + to_hours(hour_in + 4), false)::INT AS label
FROM cohort_hours
LEFT JOIN (SELECT icustay_id, min(starttime) AS onset FROM drug_episodes
           WHERE drug = 'vasopressor' GROUP BY icustay_id) USING (icustay_id)
WHERE hour_in >= 1 AND (onset IS NULL OR intime + to_hours(hour_in) < onset)
