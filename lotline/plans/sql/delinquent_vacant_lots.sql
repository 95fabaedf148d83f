-- uses: parcel_features
SELECT row_no, Handle, Txyear, Txbalance, TaxDelinq
FROM parcel_features
WHERE AsrVacLot AND TaxDelinq >= 3 AND NOT PrmBldg AND NOT Rmv
