-- Valid bedside readings inside their stay, in metric units.
-- uses: identified_chart_events
SELECT * EXCLUDE (row_id) FROM identified_chart_events
