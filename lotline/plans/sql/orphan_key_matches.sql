WITH orphans AS (
    SELECT handle AS orphan, count(*) AS n_rows, regexp_replace(trim(handle, ' '), '\.0$', '') AS cleaned
    FROM (
        SELECT handle FROM assessments
        UNION ALL SELECT handle FROM condemnations
        UNION ALL SELECT handle FROM land_bank
        UNION ALL SELECT handle FROM surveys
        UNION ALL SELECT handle FROM services
        UNION ALL SELECT handle FROM permits WHERE permit_kind <> 'demolition'
    ) ANTI JOIN parcels USING (handle)
    WHERE handle IS NOT NULL
    GROUP BY handle
), closest AS (
    SELECT orphan, handle, levenshtein(cleaned, handle)::INT AS distance
    FROM orphans JOIN (SELECT DISTINCT handle FROM parcels) ON levenshtein(cleaned, handle) <= 1
    QUALIFY distance = min(distance) OVER (PARTITION BY orphan)
)
SELECT orphan, n_rows, min(distance) AS distance, count(handle) AS n_candidates,
       CASE WHEN count(handle) = 1 THEN min(handle) END AS suggested
FROM orphans LEFT JOIN closest USING (orphan)
GROUP BY orphan, n_rows
