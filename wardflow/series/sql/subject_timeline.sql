-- Each subject's admissions, stays, readings and treatments as one numbered sequence.
-- uses: variable_readings, treatment_courses
WITH in_stays(icustay_id, event_time, kind, name, value) AS (
    SELECT icustay_id, charttime, source, variable, value FROM variable_readings
    UNION ALL SELECT icustay_id, intime, 'icu_in', first_careunit, NULL FROM icustays
    UNION ALL SELECT icustay_id, outtime, 'icu_out', first_careunit, NULL FROM icustays
    UNION ALL
    SELECT icustay_id, starttime, 'treatment_start', treatment, NULL FROM treatment_courses
    UNION ALL SELECT icustay_id, endtime, 'treatment_end', treatment, NULL FROM treatment_courses
), happened AS (
    SELECT subject_id, event_time, kind, name, hadm_id, icustay_id, value
    FROM in_stays JOIN icustays USING (icustay_id)
    UNION ALL
    SELECT subject_id, admittime, 'admission', admission_type, hadm_id, NULL, NULL FROM admissions
    UNION ALL
    SELECT subject_id, dischtime, 'discharge', admission_type, hadm_id, NULL, NULL FROM admissions
)
SELECT subject_id, row_number() OVER history AS event_no, event_time, kind, name, hadm_id,
       icustay_id, value,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER history)) / 1e6 AS gap_seconds
FROM happened WHERE event_time IS NOT NULL
WINDOW history AS (PARTITION BY subject_id
                   ORDER BY event_time, kind, name NULLS FIRST, hadm_id NULLS FIRST,
                            icustay_id NULLS FIRST, value NULLS FIRST)
