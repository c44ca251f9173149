-- What a release holds of each cohort stay, apart from the codes and the shift.
-- uses: cohort, variable_readings, treatment_courses
SELECT icustay_id, subject_id, age_adjusted, coalesce(r.n, 0) AS reading_count,
       coalesce(t.n, 0) AS course_count,
       (epoch_us(r.latest) - epoch_us(intime)) / 3.6e9 AS last_reading_hours,
       (epoch_us(t.latest) - epoch_us(intime)) / 3.6e9 AS last_course_hours
FROM cohort
LEFT JOIN (SELECT icustay_id, count(*) AS n, max(charttime) AS latest
           FROM variable_readings GROUP BY ALL) r USING (icustay_id)
LEFT JOIN (SELECT icustay_id, count(*) AS n, max(endtime) AS latest
           FROM treatment_courses GROUP BY ALL) t USING (icustay_id)
