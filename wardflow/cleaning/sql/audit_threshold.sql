-- Cleaned readings of the cardiac marker that still reach the threshold.
-- uses: clean_chart_events
SELECT * FROM clean_chart_events
WHERE itemid = 227429 AND value >= 20.85::DOUBLE AND NOT isnan(value)
