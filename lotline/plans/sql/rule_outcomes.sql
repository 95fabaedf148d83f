-- Every rule's test and guard on every listing outside parks and rights of way.
-- uses: parcel_features, rule_statuses
SELECT row_no, Handle, ForServCnt, rule_no, VacStatus,
       [LRA_Inventory AND (BldgCom OR BldgRes),
        VacantSurvery,
        ForestryType = 'Vacant Building' AND TaxDelinq >= 5 AND Condemn AND BoardUp > 0,
        ForestryType = 'Vacant Building' AND TaxDelinq >= 5,
        BoardUp > 0,
        VacReg + VacPnlty > 0,
        LRA_Inventory AND NOT (BldgCom OR BldgRes),
        LRA_Inventory AND PrmDemo,
        BldgVac AND PrmDemo,
        AsrVacLot AND ForServCnt > 0,
        AsrVacLot AND TaxDelinq >= 3,
        AsrTrade AND NOT (BldgCom OR BldgRes) AND ForServCnt > 0,
        VacantSurvery AND PrmDemo,
        AsrVacLot AND ForServCnt = 0,
        AsrVacLot AND Church][rule_no] IS TRUE AS meets_test,
       NOT CASE WHEN rule_no <= 6 THEN PrmDemo OR PrmOcc ELSE PrmBldg END AS passes_guard
FROM parcel_features, rule_statuses
WHERE NOT Rmv
