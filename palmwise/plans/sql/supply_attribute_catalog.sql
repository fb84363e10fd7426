SELECT Attribute_ID AS attribute_id, Attribute_Description AS attribute_description,
    Unit_Description AS unit_description, count(*) AS rows
FROM psd_rows GROUP BY ALL
