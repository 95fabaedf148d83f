-- uses: block_handles
SELECT b.*, k.built AS Handle
FROM buildings b
JOIN block_handles k ON b.city_block IS NOT DISTINCT FROM k.city_block AND b.parcel IS NOT DISTINCT FROM k.parcel
