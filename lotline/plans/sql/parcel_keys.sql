-- uses: keyed_buildings, keyed_bills, keyed_permits
SELECT source_table, Handle, count(*) AS n_rows
FROM (
    SELECT 'buildings' AS source_table, Handle FROM keyed_buildings
    UNION ALL SELECT 'tax_bills', Handle FROM keyed_bills
    UNION ALL SELECT 'permits', Handle FROM keyed_permits WHERE permit_kind = 'demolition'
)
GROUP BY ALL
