SELECT s.*, trim(c.descr, ' ' || chr(9)) AS descr, CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS finite_amount
FROM services s
LEFT JOIN service_codes c ON s.serv_type = c.service_type
