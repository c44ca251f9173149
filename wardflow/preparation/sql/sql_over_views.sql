-- The ten earliest dopamine episodes.
-- uses: drug_episodes
SELECT * EXCLUDE (drug) FROM drug_episodes WHERE drug = 'dopamine'
ORDER BY starttime, icustay_id, endtime, vasonum NULLS LAST LIMIT 10
