-- uses: rule_outcomes
SELECT row_no, Handle,
       min(rule_no) FILTER (meets_test AND passes_guard) AS rule_no,
       coalesce(arg_min(VacStatus, rule_no) FILTER (meets_test AND passes_guard), 'Not Vacant') AS VacStatus
FROM rule_outcomes
GROUP BY row_no, Handle
