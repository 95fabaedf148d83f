-- uses: assessor_flags, building_flags, condemnation_status, land_bank_inventory, maintenance_type
-- uses: recent_surveys, tax_delinquency, recent_permits, service_counts
SELECT p.row_no, p.handle AS Handle,
       BldgVac IS TRUE AS BldgVac, Church IS TRUE AS Church, AsrVacLot IS TRUE AS AsrVacLot,
       AsrVacBld IS TRUE AS AsrVacBld, AsrTrade IS TRUE AS AsrTrade, Rmv IS TRUE AS Rmv,
       ComCategory, BldgCom IS TRUE AS BldgCom, BldgRes IS TRUE AS BldgRes,
       Condemn IS TRUE AS Condemn, CndStatus, CndType,
       LRA_Usage, LRA_Inventory IS TRUE AS LRA_Inventory,
       ForestryType,
       VacantSurvery IS TRUE AS VacantSurvery,
       Txyear, Txbalance, TaxDelinq,
       PrmDemo IS TRUE AS PrmDemo, PrmBldg IS TRUE AS PrmBldg, PrmOcc IS TRUE AS PrmOcc,
       coalesce(BoardUp, 0) AS BoardUp, coalesce(ForServCnt, 0) AS ForServCnt,
       coalesce(VacReg, 0) AS VacReg, coalesce(VacPnlty, 0) AS VacPnlty
FROM parcels p
LEFT JOIN assessor_flags a ON p.handle IS NOT DISTINCT FROM a.Handle
LEFT JOIN building_flags b ON p.handle IS NOT DISTINCT FROM b.Handle
LEFT JOIN condemnation_status c ON p.handle IS NOT DISTINCT FROM c.Handle
LEFT JOIN land_bank_inventory l ON p.handle IS NOT DISTINCT FROM l.Handle
LEFT JOIN maintenance_type m ON p.handle IS NOT DISTINCT FROM m.Handle
LEFT JOIN recent_surveys v ON p.handle IS NOT DISTINCT FROM v.Handle
LEFT JOIN tax_delinquency t ON p.handle IS NOT DISTINCT FROM t.Handle
LEFT JOIN recent_permits r ON p.handle IS NOT DISTINCT FROM r.Handle
LEFT JOIN service_counts s ON p.handle IS NOT DISTINCT FROM s.Handle
