SELECT year(serviced_at)::INT AS service_year, handle AS Handle,
       (sum(count(*)) OVER (PARTITION BY service_year))::BIGINT AS year_rows, count(*) AS approx_rows
FROM services
WHERE handle IS NOT NULL AND serviced_at IS NOT NULL
GROUP BY service_year, handle
QUALIFY approx_rows >= 0.002 * year_rows
