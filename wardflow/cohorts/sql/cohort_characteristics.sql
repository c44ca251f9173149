-- Size, mean age and median length of the cohort, overall and by five dimensions.
-- uses: cohort
SELECT dimension, coalesce(label, '(missing)') AS category, count(*) AS stay_count,
       count(*) / (SELECT count(*) FROM cohort) AS stay_share,
       avg(age_adjusted) AS mean_age, median(icudur::DOUBLE) AS median_icudur
FROM (SELECT age_adjusted, icudur,
             unnest(['all', 'gender', 'ethnicity', 'insurance', 'admission_type', 'first_careunit'])
                 AS dimension,
             unnest(['all', gender, ethnicity, insurance, admission_type, first_careunit]) AS label
      FROM cohort)
GROUP BY dimension, category
