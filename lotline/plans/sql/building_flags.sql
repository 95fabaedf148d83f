-- Uses of commercial buildings, as in the library's code lists.
-- uses: keyed_buildings
SELECT Handle,
       CASE first(bldg_category ORDER BY row_no) FILTER (bldg_kind = 'commercial')
           WHEN 'IN' THEN 'Industrial'
           WHEN 'LO' THEN 'Lodging'
           WHEN 'MC' THEN 'Mercantile'
           WHEN 'OF' THEN 'Office'
           WHEN 'PB' THEN 'Public Building'
           WHEN 'PR' THEN 'Processes'
           WHEN 'PS' THEN 'Prof. Services'
           WHEN 'RR' THEN 'Restaurant/Rec.'
           WHEN 'SV' THEN 'Services'
       END AS ComCategory,
       bool_or(bldg_kind = 'commercial') AS BldgCom,
       bool_or(bldg_kind = 'residential') AS BldgRes
FROM keyed_buildings
WHERE bldg_kind IN ('commercial', 'residential')
GROUP BY Handle
