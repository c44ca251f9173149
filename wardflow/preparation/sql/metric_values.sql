-- The number and unit that each combination of typed value and unit spelling stands for.
-- uses: unit_rules
SELECT typed, spelling, metric_unit,
       CASE unit_rule WHEN 'ounces' THEN v / 16 * 0.45359237::DOUBLE
                      WHEN 'pounds' THEN v * 0.45359237::DOUBLE
                      WHEN 'fahrenheit' THEN (v - 32) * 5 / 9
                      WHEN 'inches' THEN v * 2.54::DOUBLE
                      ELSE v END AS metric_value
FROM (
    SELECT value AS typed, valueuom,
           CASE WHEN regexp_full_match(lower(value),
                                       ' *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *')
                THEN TRY_CAST(trim(value) AS DOUBLE) END AS v
    FROM (SELECT value, valueuom FROM chartevents UNION SELECT value, valueuom FROM labevents)
)
JOIN unit_rules ON spelling IS NOT DISTINCT FROM valueuom
