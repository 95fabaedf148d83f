-- uses: keyed_permits
WITH rebuilt AS (
    SELECT d.Handle, d.issued_at AS demolished_at, min(b.issued_at) AS rebuilt_at
    FROM keyed_permits d
    LEFT JOIN keyed_permits b ON b.permit_kind = 'building' AND b.Handle = d.Handle AND b.issued_at >= d.issued_at
    WHERE d.permit_kind = 'demolition' AND d.issued_at IS NOT NULL
    GROUP BY ALL
)
SELECT r.Handle, demolished_at, rebuilt_at, min(o.issued_at) AS occupied_at,
       (rebuilt_at::DATE - demolished_at::DATE)::INT AS days_to_rebuild
FROM rebuilt r
LEFT JOIN keyed_permits o ON o.permit_kind = 'occupancy' AND o.Handle = r.Handle AND o.issued_at >= rebuilt_at
GROUP BY ALL
