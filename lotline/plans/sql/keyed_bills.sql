-- uses: block_handles
SELECT b.*, k.built AS Handle, coalesce(tax_bal > 0 AND NOT isnan(tax_bal), false) AS unpaid
FROM tax_bills b
JOIN block_handles k ON b.city_block IS NOT DISTINCT FROM k.city_block AND b.parcel IS NOT DISTINCT FROM k.parcel
