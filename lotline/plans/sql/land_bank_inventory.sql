SELECT handle AS Handle, parcel_usage AS LRA_Usage, true AS LRA_Inventory
FROM land_bank
WHERE parcel_status = 'Available'
QUALIFY row_number() OVER (PARTITION BY handle ORDER BY row_no) = 1
