-- Ranges whose name is an item's label.
SELECT * FROM variable_ranges WHERE level2 IN (SELECT label FROM d_items)
