-- uses: labelled_handles
SELECT Handle, rule_no, VacStatus, TaxDelinq, ForServCnt FROM labelled_handles
