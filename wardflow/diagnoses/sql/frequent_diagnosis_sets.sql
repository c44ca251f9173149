-- Sets of two to four codes in at least 3 admissions and 1% of all.
-- uses: admission_codes
WITH RECURSIVE common AS (
    SELECT * FROM admission_codes, (SELECT count(DISTINCT hadm_id) AS total FROM admission_codes)
    WHERE n >= 3 AND n * 100 >= total
), subsets AS (
    SELECT hadm_id, total, [code] AS members, n / total AS expected FROM common
    UNION ALL
    SELECT hadm_id, s.total, list_append(members, code), expected * n / s.total
    FROM subsets s JOIN common USING (hadm_id)
    WHERE len(members) < 4 AND code > members[-1]
)
SELECT array_to_string(members, '+') AS codes, len(members)::INT AS set_size,
       count(*) AS admission_count, count(*) / total / min(expected) AS lift
FROM subsets WHERE len(members) > 1
GROUP BY members, total
HAVING count(*) >= 3 AND count(*) * 100 >= total
