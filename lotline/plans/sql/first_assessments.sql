SELECT * FROM assessments QUALIFY row_number() OVER (PARTITION BY handle ORDER BY row_no) = 1
