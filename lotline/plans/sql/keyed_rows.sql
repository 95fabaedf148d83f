-- Every row of every table that names a parcel, with its handle and faults.
-- uses: keyed_buildings, keyed_maintained, keyed_bills, keyed_permits, described_services
SELECT 'parcels' AS source_table, handle AS Handle, false AS undated, false AS unknown_service FROM parcels
UNION ALL SELECT 'assessments', handle, false, false FROM assessments
UNION ALL SELECT 'buildings', Handle, false, false FROM keyed_buildings
UNION ALL SELECT 'condemnations', handle, false, false FROM condemnations
UNION ALL SELECT 'land_bank', handle, false, false FROM land_bank
UNION ALL SELECT 'maintained', Handle, false, false FROM keyed_maintained
UNION ALL SELECT 'surveys', handle, survey_year IS NULL, false FROM surveys
UNION ALL SELECT 'tax_bills', Handle, bill_year IS NULL, false FROM keyed_bills
UNION ALL SELECT 'permits', Handle, issued_at IS NULL, false FROM keyed_permits
UNION ALL SELECT 'services', handle, serviced_at IS NULL, descr IS NULL FROM described_services
