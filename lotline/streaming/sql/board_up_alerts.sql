-- uses: ledger_lines, keyed_permits
SELECT DISTINCT service_id, issued_at AS permitted_at, p.Handle, serviced_at AS boarded_at,
       (serviced_at::DATE - issued_at::DATE)::INT AS days_after
FROM ledger_lines s JOIN keyed_permits p ON s.handle = p.Handle
WHERE descr = 'Building Board Up' AND permit_kind = 'occupancy'
  AND serviced_at > issued_at AND serviced_at <= issued_at + INTERVAL 730 DAY
