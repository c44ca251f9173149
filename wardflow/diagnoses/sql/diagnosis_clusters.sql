-- Each code with the family that it reaches through links.
-- uses: admission_codes
WITH RECURSIVE links AS (
    SELECT a.code, b.code AS partner
    FROM admission_codes a JOIN admission_codes b ON a.hadm_id = b.hadm_id AND a.code <> b.code
    GROUP BY a.code, b.code, a.n, b.n
    HAVING count(*) >= 2 AND 5 * count(*) >= a.n + b.n - count(*)
), reachable AS (
    SELECT DISTINCT code, code AS reached FROM admission_codes
    UNION
    SELECT r.code, l.partner FROM reachable r JOIN links l ON l.code = r.reached
)
SELECT code AS icd9_code, min(reached) AS cluster_code, count(*) AS cluster_size,
       (SELECT count(*) FROM links l WHERE l.code = r.code) AS link_count
FROM reachable r GROUP BY code
