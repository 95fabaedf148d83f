-- uses: labelled_handles, parcel_owners
SELECT (row_number() OVER (ORDER BY n_vacant DESC, owner_key))::INT AS owner_rank, *
FROM (
    SELECT owner_key, count(*) AS n_parcels, count(*) FILTER (VacStatus <> 'Not Vacant') AS n_vacant,
           coalesce(sum(Txbalance) FILTER (VacStatus <> 'Not Vacant'), 0) AS vacant_arrears
    FROM labelled_handles JOIN parcel_owners USING (Handle)
    WHERE owner_key IS NOT NULL
    GROUP BY owner_key
)
WHERE n_vacant > 0
QUALIFY owner_rank <= 100
