-- Six organ systems' scores for every cohort stay and day, from the day's worst values.
-- uses: cohort, variable_readings, treatment_states
WITH measured AS (
    SELECT r.*, greatest(date_sub('hour', intime, charttime) // 24, 0) AS day_in
    FROM variable_readings r JOIN cohort USING (icustay_id) WHERE NOT replaced
), ratios AS (
    SELECT icustay_id, day_in, 'ratio' AS variable, round(value / coalesce((
        SELECT s.value FROM measured s
        WHERE s.icustay_id = t.icustay_id AND s.variable = 'Oxygen share' AND s.value > 0
          AND s.charttime BETWEEN t.charttime - INTERVAL 4 HOUR AND t.charttime
        ORDER BY s.charttime DESC, s.value DESC LIMIT 1), 0.21), 6) AS value
    FROM measured t WHERE t.variable = 'Arterial O₂ tension'
), worst AS (
    SELECT icustay_id, day_in,
           min(value) FILTER (variable = 'Thrombocyte count') AS platelets,
           max(value) FILTER (variable = 'Bile pigment') AS pigment,
           max(value) FILTER (variable = 'Serum creatinine') AS creatinine,
           min(value) FILTER (variable = 'Alertness score') AS alertness,
           min(value) FILTER (variable = 'ratio') AS ratio,
           min(value) FILTER (variable = 'Mean arterial pressure') AS pressure
    FROM (SELECT icustay_id, day_in, variable, value FROM measured UNION ALL FROM ratios)
    GROUP BY ALL
), days AS (
    SELECT icustay_id, hour_in // 24 AS day_in, bool_or(is_on) AS supported
    FROM treatment_states WHERE treatment = 'vasopressor' GROUP BY ALL
)
SELECT icustay_id, day_in,
       list_sum([(platelets < t)::INT FOR t IN [150, 100, 50, 20]])::INT AS clotting,
       list_sum([(pigment >= t)::INT FOR t IN [1.2, 2, 6, 12]])::INT AS liver,
       list_sum([(creatinine >= t)::INT FOR t IN [1.2, 2, 3.5, 5]])::INT AS kidney,
       list_sum([(alertness < t)::INT FOR t IN [15, 13, 10, 6]])::INT AS brain,
       list_sum([(ratio < t)::INT FOR t IN [400, 300, 200, 100]])::INT AS lung,
       if(supported, 3, (pressure < 70)::INT) AS circulation,
       list_sum([0, clotting, liver, kidney, brain, lung, circulation])::INT AS total
FROM days LEFT JOIN worst USING (icustay_id, day_in)
