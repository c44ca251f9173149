-- The stays and subjects left after each cohort criterion.
-- uses: static_variables
SELECT step_no, step_name, count(icustay_id) AS stay_count,
       count(DISTINCT subject_id) AS subject_count,
       coalesce(lag(stay_count) OVER (ORDER BY step_no) - stay_count, 0) AS stays_removed
FROM (VALUES (1, 'all_stays'), (2, 'first_stay'), (3, 'adult'), (4, 'long_enough'),
             (5, 'short_enough')) steps(step_no, step_name)
LEFT JOIN static_variables
  ON (step_no < 2 OR visit = 1) AND (step_no < 3 OR age >= 15)
 AND (step_no < 4 OR icudur >= 12) AND (step_no < 5 OR icudur <= 240)
GROUP BY step_no, step_name
