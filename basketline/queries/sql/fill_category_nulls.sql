WITH markers AS $missing_markers
SELECT
    if(category_id NOT IN (FROM markers), category_id, '-1') AS category_id,
    if(hierarchy NOT IN (FROM markers), hierarchy, '-1') AS hierarchy,
    if(NOT isnan(weight), weight, -1) AS weight,
    if(parent_id NOT IN (FROM markers), parent_id, '-1') AS parent_id,
    if(category_name NOT IN (FROM markers), category_name, '-1') AS category_name
FROM categories
