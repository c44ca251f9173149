-- Every raw reading as typed and as converted.
-- uses: metric_values
SELECT row_id, itemid, typed AS typed_value, spelling AS typed_unit, metric_value AS value,
       metric_unit AS valueuom
FROM chartevents c
JOIN metric_values
  ON typed IS NOT DISTINCT FROM c.value AND spelling IS NOT DISTINCT FROM c.valueuom
