-- Non-metric readings converted exactly, in whole numbers of 10^-8 before and 10^-15 after.
-- uses: unit_rules
WITH parsed AS (
    SELECT row_id, unit_rule, metric_unit,
           CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN (TRY_CAST(trim(value) AS DECIMAL(20, 8)) * 100000000)::HUGEINT END AS v
    FROM chartevents JOIN unit_rules ON spelling = valueuom
    WHERE unit_rule <> 'none'
), fractions AS (
    SELECT row_id, metric_unit,
           CASE unit_rule WHEN 'fahrenheit' THEN (v - 3200000000) * 50000000
                          WHEN 'inches' THEN v * 25400000 ELSE v * 45359237 END AS top,
           CASE unit_rule WHEN 'ounces' THEN 160 WHEN 'pounds' THEN 10
                          WHEN 'fahrenheit' THEN 9 ELSE 1 END AS bottom
    FROM parsed
), exact AS (
    SELECT row_id, metric_unit,
           (sign(top) * ((2 * abs(top) + bottom) // (2 * bottom)))::DECIMAL(38, 0)
               * 0.000000000000001 AS value
    FROM fractions
)
SELECT row_id, value::DECIMAL(38, 15) AS value,
       rtrim(rtrim(value::VARCHAR, '0'), '.') AS value_text,
       metric_unit AS valueuom
FROM exact
