-- uses: keyed_buildings, keyed_maintained
SELECT source_table, Handle, count(*) AS n_rows, count(DISTINCT compared) AS n_versions, min(row_no) AS first_row_no,
       arg_min(compared, row_no) <> arg_max(compared, row_no) AS last_differs
FROM (
    SELECT 'assessments' AS source_table, handle AS Handle, row_no,
           [vac_bldg_year, asr_class_code, asr_land_use1, cda_land_use1]::VARCHAR[] AS compared
    FROM assessments
    UNION ALL SELECT 'buildings', Handle, row_no, [bldg_category] FROM keyed_buildings WHERE bldg_kind = 'commercial'
    UNION ALL SELECT 'condemnations', handle, row_no, [status_code, inspect_type] FROM condemnations
    UNION ALL SELECT 'land_bank', handle, row_no, [parcel_usage] FROM land_bank WHERE parcel_status = 'Available'
    UNION ALL SELECT 'maintained', Handle, row_no, [property_type] FROM keyed_maintained
)
WHERE Handle IS NOT NULL
GROUP BY source_table, Handle
HAVING n_versions > 1
