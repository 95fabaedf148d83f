-- uses: classify_vacancy, parcel_features, parcel_adjacency, outline_measures
WITH labelled AS (
    SELECT f.*, VacStatus FROM parcel_features f JOIN classify_vacancy USING (row_no)
), neighbors AS (
    SELECT row_a, row_b FROM parcel_adjacency UNION SELECT row_b, row_a FROM parcel_adjacency
)
SELECT lot.row_no, lot.Handle, lot.LRA_Inventory AS on_offer, area_sqft,
       min(home.row_no) AS home_row_no, arg_min(home.Handle, home.row_no) AS home_handle
FROM labelled lot
JOIN outline_measures USING (row_no)
JOIN neighbors ON row_a = lot.row_no
JOIN labelled home ON home.row_no = row_b
WHERE lot.VacStatus LIKE '%Lot' AND home.VacStatus = 'Not Vacant'
  AND home.BldgRes AND NOT home.PrmDemo AND home.Txbalance IS NULL
GROUP BY ALL
