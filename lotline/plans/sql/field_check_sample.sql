-- uses: labelled_handles
SELECT Handle, coalesce(rule_no, 0) AS stratum, VacStatus,
       (row_number() OVER (PARTITION BY rule_no ORDER BY sha256('2019:' || Handle)))::INT AS draw_no,
       greatest(1, count(*) OVER (PARTITION BY rule_no) / 50) AS weight
FROM labelled_handles
QUALIFY draw_no <= 50
