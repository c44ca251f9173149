-- Demographics, age, ICU hours and visit number per stay.
-- uses: stay_number
SELECT s.subject_id, s.hadm_id, icustay_id, dob, gender, admittime, dischtime, intime, outtime,
       admission_type, insurance, first_careunit, ethnicity,
       (year(intime) - year(dob) - (strftime(intime, '%m%d') < strftime(dob, '%m%d'))::INT)::DOUBLE
           AS age,
       CASE WHEN age > 90 THEN 90 ELSE age END AS age_adjusted,
       date_sub('hour', intime, outtime) AS icudur, visit
FROM stay_number s
JOIN patients p ON p.subject_id = s.subject_id
JOIN admissions a ON a.hadm_id = s.hadm_id
