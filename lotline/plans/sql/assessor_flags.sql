-- The assessor's class and land-use codes, as in the library's code lists.
-- uses: first_assessments
SELECT handle AS Handle,
       vac_bldg_year > 2016 AS BldgVac,
       (asr_class_code BETWEEN 19 AND 27 OR asr_class_code BETWEEN 30 AND 37) IS TRUE AS Church,
       (asr_land_use1 IN (1010, 9100)) IS TRUE AS AsrVacLot,
       (asr_land_use1 IN (9111, 9112, 9141, 9142, 9151, 9152, 9171, 9172, 9400)) IS TRUE AS AsrVacBld,
       (asr_land_use1 IN (5000, 5100, 5190, 5200, 5300, 5400, 5600, 5700, 5800, 5900, 5990, 9140)) IS TRUE AS AsrTrade,
       (asr_land_use1 IN (4500, 7600, 7610) OR cda_land_use1 IN (4500, 6242, 7600, 7610)) IS TRUE AS Rmv
FROM first_assessments
