-- The rows of each of the sixteen prepared tables.
-- uses: diagnosis_codes, admission_summary, item_dictionary, chart_events, lab_events
-- uses: stay_notes, ventilation_episodes, drug_episodes
SELECT 'diagnosis_codes' AS table_name, count(*) AS row_count FROM diagnosis_codes
UNION ALL SELECT 'admission_summary', count(*) FROM admission_summary
UNION ALL SELECT 'item_dictionary', count(*) FROM item_dictionary
UNION ALL SELECT 'chart_events', count(*) FROM chart_events
UNION ALL SELECT 'lab_events', count(*) FROM lab_events
UNION ALL SELECT 'stay_notes', count(*) FROM stay_notes
UNION ALL SELECT 'ventilation_episodes', count(*) FROM ventilation_episodes
UNION ALL
SELECT drug || '_episodes', count(icustay_id)
FROM (SELECT unnest(['adenosine', 'dobutamine', 'dopamine', 'epinephrine', 'milrinone',
                     'norepinephrine', 'phenylephrine', 'vasopressin', 'vasopressor']) AS drug)
LEFT JOIN drug_episodes USING (drug)
GROUP BY drug
