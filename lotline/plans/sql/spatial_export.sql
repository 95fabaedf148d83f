-- uses: vacancy_estimate, reproject_outlines
WITH numbers AS (
    SELECT row_no, handle,
           CASE WHEN regexp_full_match(handle, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trim(handle) AS DOUBLE) END AS number
    FROM parcels
), bounds AS (
    SELECT row_no, count(x_ft)::INT AS n_vertices,
           min(x_ft) AS min_x, min(y_ft) AS min_y, max(x_ft) AS max_x, max(y_ft) AS max_y
    FROM reproject_outlines
    GROUP BY row_no
)
SELECT CASE WHEN VacStatus LIKE '%Building' THEN 'buildings' ELSE 'lots' END AS layer,
       p.row_no, coalesce(n_vertices, 0) AS n_vertices, min_x, min_y, max_x, max_y
FROM vacancy_estimate e
JOIN (SELECT DISTINCT handle, number FROM numbers) h ON e.Handle IS NOT DISTINCT FROM h.handle
JOIN numbers p ON p.number IS NOT DISTINCT FROM h.number
LEFT JOIN bounds b ON b.row_no = p.row_no
