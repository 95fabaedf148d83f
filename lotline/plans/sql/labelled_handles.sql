-- Each non-null labelled handle once, with its features.
-- uses: parcel_features, classify_vacancy
SELECT DISTINCT f.* EXCLUDE (row_no), rule_no, VacStatus
FROM parcel_features f JOIN classify_vacancy USING (row_no)
WHERE f.Handle IS NOT NULL
