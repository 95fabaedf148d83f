-- uses: keyed_bills
SELECT Handle,
       CASE WHEN count(bill_year) = count(*) THEN min(bill_year) END AS Txyear,
       sum(tax_bal) AS Txbalance,
       2019 - Txyear AS TaxDelinq
FROM keyed_bills
WHERE unpaid
GROUP BY Handle
