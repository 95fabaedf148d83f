-- uses: keyed_buildings, described_services
SELECT field_name, raw_code, count(*) AS n_rows, count(DISTINCT Handle) AS n_handles
FROM (
    SELECT 'bldg_category' AS field_name, bldg_category AS raw_code, Handle,
           bldg_category IN ('IN', 'LO', 'MC', 'OF', 'PB', 'PR', 'PS', 'RR', 'SV') AS known
    FROM keyed_buildings WHERE bldg_kind = 'commercial'
    UNION ALL
    SELECT 'status_code', status_code, handle, status_code IN ('B', 'L', 'R', 'W') FROM condemnations
    UNION ALL
    SELECT 'inspect_type', inspect_type, handle,
           inspect_type IN ('CB', 'CD', 'CE', 'CF', 'CO', 'CV', 'LB', 'LD', 'LE', 'LF', 'NE', 'SG', 'XX')
    FROM condemnations
    UNION ALL
    SELECT 'serv_type', serv_type::VARCHAR, handle, descr IS NOT NULL FROM described_services
)
WHERE known IS NOT TRUE
GROUP BY ALL
