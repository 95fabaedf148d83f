-- uses: ledger_lines
SELECT service_id, handle AS Handle, descr, serviced_at, date_trunc('month', posted_at)::DATE AS posted_month, amount
FROM ledger_lines
