-- uses: labelled_handles
SELECT Handle[2:5] AS block_no, Handle[6:7] AS sub_block, count(*) AS n_parcels,
       count(*) FILTER (VacStatus = 'Vacant Building') AS n_vacant_buildings,
       count(*) FILTER (VacStatus = 'Possible Building') AS n_possible_buildings,
       count(*) FILTER (VacStatus = 'Vacant Lot') AS n_vacant_lots,
       count(*) FILTER (VacStatus = 'Possible Vacant Lot') AS n_possible_lots,
       avg((VacStatus <> 'Not Vacant')::INT) AS vacancy_rate,
       coalesce(sum(Txbalance) FILTER (VacStatus <> 'Not Vacant'), 0) AS vacant_arrears
FROM labelled_handles
WHERE regexp_full_match(Handle, '[0-9]{11}')
GROUP BY ROLLUP (block_no, sub_block)
