-- Starts per treatment, stay and clock hour, for all ten treatments.
-- uses: hourly_drug_starts, hourly_ventilation_starts
SELECT drug AS treatment, * EXCLUDE (drug) FROM hourly_drug_starts
UNION ALL
SELECT 'ventilation', * FROM hourly_ventilation_starts
