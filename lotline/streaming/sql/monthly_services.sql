-- uses: ledger_lines
SELECT date_trunc('month', serviced_at)::DATE AS service_month, serv_type,
       count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       coalesce(sum(finite_amount) FILTER (NOT late), 0) AS on_time_amount,
       coalesce(sum(finite_amount) FILTER (late), 0) AS late_amount
FROM (SELECT *, posted_at IS NULL OR posted_at > serviced_at + INTERVAL 30 DAY AS late FROM ledger_lines)
WHERE serviced_at IS NOT NULL
GROUP BY ALL
