-- The conversion rule and the resulting unit for every unit spelling in use.
SELECT spelling, unit_rule,
       CASE unit_rule WHEN 'ounces' THEN 'kg' WHEN 'pounds' THEN 'kg' WHEN 'fahrenheit' THEN 'Deg C'
                      WHEN 'inches' THEN 'cm' ELSE spelling END AS metric_unit
FROM (
    SELECT valueuom AS spelling,
           CASE WHEN contains(lower(valueuom), 'oz') THEN 'ounces'
                WHEN contains(lower(valueuom), 'lbs') THEN 'pounds'
                WHEN regexp_matches(lower(valueuom), '(?s)deg.*f|^\?f$') THEN 'fahrenheit'
                WHEN regexp_matches(lower(valueuom), 'inch|^in$') THEN 'inches'
                ELSE 'none' END AS unit_rule
    FROM (SELECT valueuom FROM chartevents UNION SELECT valueuom FROM labevents)
)
