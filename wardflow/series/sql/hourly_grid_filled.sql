-- Every cohort stay, variable and hour, with the last measured value or the standard one.
-- uses: cohort_hours, ranged_items, stay_hour_variables
SELECT g.icustay_id, g.variable, g.hour_in, coalesce(m.hour_in = g.hour_in, false) AS measured,
       coalesce(m.value_mean, g.impute) AS value, g.hour_in - m.hour_in AS hours_since
FROM (SELECT * FROM cohort_hours, (SELECT DISTINCT label AS variable, impute FROM ranged_items)) g
ASOF LEFT JOIN stay_hour_variables m
  ON m.icustay_id = g.icustay_id AND m.variable = g.variable AND g.hour_in >= m.hour_in
