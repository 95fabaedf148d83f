-- One row per distinct listed handle outside parks, and per signal.
-- uses: labelled_handles
SELECT Handle,
       unnest(['assessor', 'condemned', 'land_bank', 'maintained', 'survey', 'tax']) AS signal_name,
       unnest([AsrVacLot OR AsrVacBld, Condemn, LRA_Inventory, ForestryType IN ('Vacant Building', 'Vacant Lot'),
               VacantSurvery, TaxDelinq >= 3]) IS TRUE AS shown
FROM labelled_handles
