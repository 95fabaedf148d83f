-- uses: keyed_bills, labelled_handles
WITH yearly AS (
    SELECT coalesce(VacStatus, 'Unclassified') AS VacStatus, bill_year,
           count(*) AS n_bills, count(DISTINCT Handle) AS n_parcels, sum(tax_bal) AS balance
    FROM keyed_bills LEFT JOIN labelled_handles USING (Handle)
    WHERE unpaid
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(balance) FROM yearly e WHERE e.VacStatus = y.VacStatus AND e.bill_year <= y.bill_year)
           AS running_balance
FROM yearly y
