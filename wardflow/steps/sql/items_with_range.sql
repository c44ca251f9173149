-- Items whose label names a range.
SELECT * FROM d_items WHERE label IN (SELECT level2 FROM variable_ranges)
