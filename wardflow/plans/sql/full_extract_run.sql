-- The rows of each of the six outputs of an extract.
-- uses: cohort, lab_events, clean_chart_events, audit_threshold, hourly_vitals
-- uses: vasopressor_starts_csv
SELECT 'cohort' AS output_name, count(*) AS row_count FROM cohort
UNION ALL SELECT 'lab_events', count(*) FROM lab_events
UNION ALL SELECT 'clean_chart_events', count(*) FROM clean_chart_events
UNION ALL SELECT 'audit_threshold', count(*) FROM audit_threshold
UNION ALL SELECT 'hourly_vitals', count(*) FROM hourly_vitals
UNION ALL SELECT 'vasopressor_starts_csv', count(*) FROM vasopressor_starts_csv
