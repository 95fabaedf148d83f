-- uses: labelled_handles, parcel_owners
WITH RECURSIVE ties AS (
    SELECT Handle, unnest(['name ' || owner_key, 'address ' || address_key]) AS tie FROM parcel_owners
), links AS (
    SELECT Handle AS a, min(Handle) OVER (PARTITION BY tie) AS b FROM ties WHERE tie IS NOT NULL
), reached(origin, Handle) AS (
    SELECT Handle, Handle FROM parcel_owners
    UNION
    SELECT origin, b FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = Handle
    WHERE origin < b
), members AS (
    SELECT Handle, min(origin) AS group_id FROM reached GROUP BY Handle
)
SELECT Handle, group_id, count(*) OVER whole AS n_parcels, count(DISTINCT owner_key) OVER whole AS n_names,
       count(*) FILTER (VacStatus <> 'Not Vacant') OVER whole AS n_vacant
FROM members JOIN parcel_owners USING (Handle) LEFT JOIN labelled_handles USING (Handle)
WINDOW whole AS (PARTITION BY group_id)
