-- uses: classify_vacancy, outline_centers
SELECT row_no, c.Handle, center_lon AS lon, center_lat AS lat, VacStatus,
       VacStatus LIKE '%Building' AS is_building, VacStatus LIKE '%Lot' AS is_lot
FROM classify_vacancy c JOIN outline_centers USING (row_no)
