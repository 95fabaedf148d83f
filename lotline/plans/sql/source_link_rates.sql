-- uses: keyed_rows
WITH offices AS (
    SELECT unnest(['assessments', 'buildings', 'condemnations', 'land_bank', 'maintained',
                   'surveys', 'tax_bills', 'permits', 'services']) AS source_table
), marked AS (
    SELECT source_table, Handle,
           CASE WHEN Handle IS NULL THEN 'null'
                WHEN Handle IN (SELECT handle FROM parcels) THEN 'linked'
                ELSE 'orphan' END AS fate
    FROM keyed_rows
)
SELECT source_table,
       count(fate) AS n_rows,
       count(*) FILTER (fate = 'null') AS n_null,
       count(*) FILTER (fate = 'linked') AS n_linked,
       count(*) FILTER (fate = 'orphan') AS n_orphan,
       count(DISTINCT Handle) FILTER (fate = 'orphan') AS n_orphan_keys,
       count(DISTINCT Handle) FILTER (fate = 'linked')
           / (SELECT nullif(count(DISTINCT handle), 0) FROM parcels) AS coverage
FROM offices LEFT JOIN marked USING (source_table)
GROUP BY source_table
