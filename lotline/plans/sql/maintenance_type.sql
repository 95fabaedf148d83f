-- uses: keyed_maintained
SELECT Handle, property_type AS ForestryType
FROM keyed_maintained
QUALIFY row_number() OVER (PARTITION BY Handle ORDER BY row_no) = 1
