SELECT rule_no::INT AS rule_no,
       CASE WHEN rule_no <= 3 THEN 'Vacant Building'
            WHEN rule_no <= 6 THEN 'Possible Building'
            WHEN rule_no <= 13 THEN 'Vacant Lot'
            ELSE 'Possible Vacant Lot' END AS VacStatus
FROM range(1, 16) AS rules(rule_no)
