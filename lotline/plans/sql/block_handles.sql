-- The handle for every block and parcel number that occurs.
SELECT city_block, parcel,
       '1' || repeat('0', greatest(6 - length(block_text), 0)) || block_text || '0'
           || coalesce(repeat('0', greatest(3 - length(parcel_text), 0)) || parcel_text, 'NA') AS built
FROM (
    SELECT city_block, parcel, parcel::VARCHAR AS parcel_text,
           CASE WHEN isfinite(city_block) THEN replace(printf('%.2f', city_block), '.', '') ELSE 'NA' END AS block_text
    FROM (
        SELECT city_block, parcel FROM buildings
        UNION SELECT city_block, parcel FROM tax_bills
        UNION SELECT city_block, parcel FROM permits
    )
)
