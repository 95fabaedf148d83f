-- uses: rule_outcomes, classify_vacancy
WITH written AS (
    SELECT row_no, min(rule_no) AS new_rule, arg_min(VacStatus, rule_no) AS status
    FROM rule_outcomes
    WHERE meets_test AND passes_guard AND rule_no <> 13 AND (rule_no <> 12 OR ForServCnt > 1)
    GROUP BY row_no
)
SELECT row_no, Handle, rule_no AS old_rule, VacStatus AS old_status,
       new_rule, coalesce(status, 'Not Vacant') AS new_status
FROM classify_vacancy LEFT JOIN written USING (row_no)
WHERE VacStatus <> coalesce(status, 'Not Vacant')
