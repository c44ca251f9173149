-- Every unit spelling per source and item, with its rule and share.
-- uses: unit_rules
SELECT source, itemid, valueuom, unit_rule, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source, itemid) AS item_share
FROM (SELECT 'chart' AS source, itemid, valueuom FROM chartevents
      UNION ALL SELECT 'lab', itemid, valueuom FROM labevents)
JOIN unit_rules ON spelling IS NOT DISTINCT FROM valueuom
GROUP BY source, itemid, valueuom, unit_rule
