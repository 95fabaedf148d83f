-- uses: ledger_lines
WITH marked AS (
    SELECT *, serviced_at - lag(serviced_at) OVER (PARTITION BY handle ORDER BY serviced_at) AS gap
    FROM ledger_lines
    WHERE handle IS NOT NULL AND serviced_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 90 DAY)
                  OVER (PARTITION BY handle ORDER BY serviced_at) AS episode_no
    FROM marked
)
SELECT handle AS Handle, episode_no::INT AS episode_no, min(serviced_at) AS started_at, max(serviced_at) AS ended_at,
       count(*) AS n_services, sum(finite_amount) AS total_amount
FROM numbered
GROUP BY ALL
