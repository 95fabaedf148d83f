-- uses: block_handles, permit_dates
SELECT p.permit_kind, CASE WHEN p.permit_kind = 'demolition' THEN k.built ELSE p.handle END AS Handle,
       d.issued_at, d.issue_year
FROM permits p
JOIN block_handles k ON p.city_block IS NOT DISTINCT FROM k.city_block AND p.parcel IS NOT DISTINCT FROM k.parcel
JOIN permit_dates d ON p.issue_date IS NOT DISTINCT FROM d.issue_date
