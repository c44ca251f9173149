-- The cleaned readings of body length.
-- uses: clean_chart_events
SELECT * FROM clean_chart_events WHERE itemid = 226707
