-- Each set of drugs that ran together in a stay, and for how long.
-- uses: drug_episodes
WITH infusions AS (
    SELECT * FROM drug_episodes WHERE drug <> 'vasopressor' AND starttime < endtime
), stretches AS (
    SELECT icustay_id, since, lead(since) OVER (PARTITION BY icustay_id ORDER BY since) AS until
    FROM (SELECT DISTINCT icustay_id, unnest([starttime, endtime]) AS since FROM infusions)
), running AS (
    SELECT icustay_id, since, until, list_sort(list(DISTINCT drug)) AS names
    FROM stretches JOIN infusions USING (icustay_id)
    WHERE starttime <= since AND since < endtime
    GROUP BY ALL
)
SELECT icustay_id, array_to_string(names, '+') AS drugs, len(names)::INT AS drug_count,
       min(since) AS first_start, sum(epoch_us(until) - epoch_us(since)) / 6e7 AS total_minutes
FROM running GROUP BY icustay_id, names
