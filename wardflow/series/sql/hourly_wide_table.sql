-- One row per cohort stay and hour, with seven variables and two treatment flags.
-- uses: cohort_hours, stay_hour_variables, treatment_episodes
WITH treated AS (
    SELECT icustay_id, hour_in, list(treatment) AS treatments
    FROM cohort_hours JOIN treatment_episodes USING (icustay_id)
    WHERE greatest(starttime, intime + to_hours(hour_in))
        < least(endtime, intime + to_hours(hour_in + 1))
    GROUP BY ALL
)
SELECT icustay_id, hour_in, gender, age_adjusted,
       max(value_mean) FILTER (variable = 'Pulse rate') AS pulse,
       max(value_mean) FILTER (variable = 'Mean arterial pressure') AS mean_pressure,
       max(value_mean) FILTER (variable = 'Breathing rate') AS breathing,
       max(value_mean) FILTER (variable = 'Pulse oximetry') AS oximetry,
       max(value_mean) FILTER (variable = 'Body temperature') AS temperature,
       max(value_mean) FILTER (variable = 'Serum lactate') AS lactate,
       max(value_mean) FILTER (variable = 'Serum creatinine') AS creatinine,
       coalesce(list_contains(treatments, 'ventilation'), false) AS ventilated,
       coalesce(list_contains(treatments, 'vasopressor'), false) AS on_vasopressor
FROM cohort_hours
LEFT JOIN stay_hour_variables USING (icustay_id, hour_in)
LEFT JOIN treated USING (icustay_id, hour_in)
GROUP BY ALL
