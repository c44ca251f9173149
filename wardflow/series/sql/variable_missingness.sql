-- Per variable, the cohort's stays and hours that have a measurement.
-- uses: ranged_items, stay_hour_variables, cohort
SELECT variable, count(DISTINCT icustay_id) AS stays_measured, count(icustay_id) AS hours_measured,
       stays_measured / (SELECT nullif(count(*), 0) FROM cohort) AS stay_share,
       hours_measured / (SELECT sum(icudur + 1) FROM cohort) AS hour_share
FROM (SELECT DISTINCT label AS variable FROM ranged_items)
LEFT JOIN stay_hour_variables USING (variable)
GROUP BY variable
