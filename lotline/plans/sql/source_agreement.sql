-- uses: parcel_signals
WITH signals AS (
    SELECT unnest(['assessor', 'condemned', 'land_bank', 'maintained', 'survey', 'tax']) AS name
), counted AS (
    SELECT x.name AS signal_a, y.name AS signal_b,
           count(*) FILTER (a.shown AND b.shown) AS n_both,
           count(*) FILTER (a.shown AND NOT b.shown) AS n_only_a,
           count(*) FILTER (b.shown AND NOT a.shown) AS n_only_b,
           count(*) FILTER (NOT a.shown AND NOT b.shown) AS n_neither,
           avg((a.shown = b.shown)::INT) AS observed,
           avg(a.shown::INT) * avg(b.shown::INT) + (1 - avg(a.shown::INT)) * (1 - avg(b.shown::INT)) AS chance
    FROM signals x
    JOIN signals y ON x.name < y.name
    LEFT JOIN parcel_signals a ON a.signal_name = x.name
    LEFT JOIN parcel_signals b ON b.signal_name = y.name AND b.Handle = a.Handle
    GROUP BY x.name, y.name
)
SELECT * EXCLUDE (observed, chance), (observed - chance) / nullif(1 - chance, 0) AS kappa FROM counted
