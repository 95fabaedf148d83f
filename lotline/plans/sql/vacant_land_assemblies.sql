-- uses: classify_vacancy, parcel_features, outline_measures, parcel_adjacency
WITH RECURSIVE members AS (
    SELECT row_no, c.Handle, LRA_Inventory, area_sqft
    FROM classify_vacancy c JOIN parcel_features USING (row_no) JOIN outline_measures USING (row_no)
    WHERE VacStatus <> 'Not Vacant'
), links AS (
    SELECT row_a, row_b FROM parcel_adjacency UNION SELECT row_b, row_a FROM parcel_adjacency
), reached(origin, row_no) AS (
    SELECT row_no, row_no FROM members
    UNION
    SELECT origin, row_b FROM reached r JOIN links ON row_a = r.row_no JOIN members m ON m.row_no = row_b
)
SELECT row_no, Handle, assembly_id, count(*) OVER site AS n_members,
       count(*) FILTER (LRA_Inventory) OVER site AS n_land_bank, sum(area_sqft) OVER site AS assembly_sqft
FROM members JOIN (SELECT row_no, min(origin) AS assembly_id FROM reached GROUP BY row_no) USING (row_no)
WINDOW site AS (PARTITION BY assembly_id)
