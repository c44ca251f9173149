-- The six columns of the item dictionary.
SELECT itemid, label, dbsource, linksto, category, unitname FROM d_items
