-- uses: ledger_lines, labelled_handles
SELECT coalesce(VacStatus, 'Unclassified') AS VacStatus, year(serviced_at)::INT AS service_year, descr,
       count(*) AS n_services, count(DISTINCT s.handle) AS n_handles, sum(finite_amount) AS total_amount
FROM ledger_lines s LEFT JOIN labelled_handles h ON s.handle = h.Handle
GROUP BY ALL
