-- Listed coins that the report eligibility rule drops, with the reason.
SELECT id, name, CASE WHEN name IS NULL THEN 'null_name' ELSE 'excluded_fragment' END AS reason
FROM coin_listing
WHERE name IS NULL OR strpos(lower(name), 'innovative') > 0
