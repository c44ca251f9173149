-- Pearson correlation of each two variables over the cohort hours that have both.
-- uses: stay_hour_variables
SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS hour_count,
       CASE WHEN count(DISTINCT a.value_mean) > 1 AND count(DISTINCT b.value_mean) > 1
            THEN corr(a.value_mean, b.value_mean) END AS correlation
FROM stay_hour_variables a JOIN stay_hour_variables b USING (icustay_id, hour_in)
WHERE a.variable < b.variable
GROUP BY ALL
HAVING count(*) >= 30
