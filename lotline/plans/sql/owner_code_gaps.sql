-- uses: building_flags, tax_delinquency, recent_permits
WITH coded AS (
    SELECT DISTINCT handle AS Handle, handle[1:7] || '0' || handle[9:11] AS base_handle
    FROM parcels
    WHERE regexp_full_match(handle, '[0-9]{7}[1-9][0-9]{3}')
)
SELECT c.Handle, base_handle,
       (base_handle IN (SELECT handle FROM parcels)) IS TRUE AS base_listed,
       b.Handle IS NOT NULL AS has_building,
       Txbalance,
       PrmDemo IS TRUE AS PrmDemo
FROM coded c
LEFT JOIN building_flags b ON b.Handle = base_handle
LEFT JOIN tax_delinquency t ON t.Handle = base_handle
LEFT JOIN recent_permits p ON p.Handle = base_handle
