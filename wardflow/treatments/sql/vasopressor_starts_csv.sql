-- Hourly starts on the list of any vasopressor.
-- uses: hourly_drug_starts
SELECT * EXCLUDE (drug) FROM hourly_drug_starts WHERE drug = 'vasopressor'
