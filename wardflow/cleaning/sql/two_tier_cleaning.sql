-- Bedside events with impossible values blanked and extreme ones clamped.
-- uses: chart_events, ranged_items
SELECT subject_id, hadm_id, icustay_id, charttime, itemid,
       CASE WHEN action = 'raised' THEN valid_low WHEN action = 'lowered' THEN valid_high
            WHEN action <> 'blanked' THEN value END AS value,
       valueuom, action
FROM (
    SELECT *, CASE WHEN label IS NULL THEN 'no_range'
                   WHEN value IS NULL THEN 'missing'
                   WHEN isnan(value) OR value NOT BETWEEN outlier_low AND outlier_high
                       THEN 'blanked'
                   WHEN value < valid_low THEN 'raised'
                   WHEN value > valid_high THEN 'lowered'
                   ELSE 'kept' END AS action
    FROM chart_events LEFT JOIN ranged_items USING (itemid)
)
