-- uses: rule_statuses, rule_outcomes
WITH ranked AS (
    SELECT *, meets_test AND passes_guard AS holds,
           count(*) FILTER (meets_test AND passes_guard) OVER (PARTITION BY row_no) AS n_holding,
           count(*) FILTER (meets_test AND passes_guard) OVER (PARTITION BY row_no ORDER BY rule_no) AS n_so_far
    FROM rule_outcomes
)
SELECT rule_no, s.VacStatus,
       count(*) FILTER (holds) AS n_true,
       count(*) FILTER (holds AND n_so_far = 1) AS n_won,
       count(*) FILTER (holds AND n_holding = 1) AS n_only,
       count(*) FILTER (meets_test AND NOT passes_guard) AS n_blocked
FROM rule_statuses s LEFT JOIN ranked USING (rule_no)
GROUP BY ALL
