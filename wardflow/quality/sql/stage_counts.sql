-- Rows at each stage from raw readings to hourly vitals.
-- uses: chart_events, clean_chart_events, hourly_vitals
SELECT 'raw' AS stage, count(*) AS row_count FROM chartevents
UNION ALL SELECT 'valid', count(valuenum) FROM chartevents WHERE coalesce(error, 0) <> 1
UNION ALL SELECT 'in_stay', count(*) FROM chart_events
UNION ALL SELECT 'imputed', count(*) FROM clean_chart_events
UNION ALL SELECT 'complete', count(valueuom) FROM clean_chart_events WHERE NOT isnan(value)
UNION ALL SELECT 'hourly', count(*) FROM hourly_vitals
