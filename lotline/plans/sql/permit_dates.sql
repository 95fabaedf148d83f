WITH split AS (
    SELECT issue_date, count(*) AS n_rows,
           regexp_extract(
               upper(issue_date),
               '^ *(\d\d?)[-/.](\d\d?)[-/.](\d\d|\d{4}) +(\d\d?):([0-5]\d):([0-5]\d) *(AM|PM)? *$',
               ['mm', 'dd', 'yy', 'hh', 'mi', 'ss', 'half']) AS part
    FROM permits
    GROUP BY issue_date
), numbers AS (
    SELECT *, try_cast(part.yy AS INT) AS yy, try_cast(part.hh AS INT) AS hh, coalesce(part.half, '') AS half
    FROM split
), resolved AS (
    SELECT *,
           CASE WHEN length(part.yy) = 4 THEN nullif(yy, 0) WHEN yy >= 69 THEN 1900 + yy ELSE 2000 + yy END AS yyyy,
           CASE WHEN half = '' AND hh <= 23 THEN hh
                WHEN half = 'AM' AND hh BETWEEN 1 AND 12 THEN hh % 12
                WHEN half = 'PM' AND hh BETWEEN 1 AND 12 THEN hh % 12 + 12 END AS hh24
    FROM numbers
)
SELECT issue_date,
       try_strptime(printf('%04d-%s-%s %d:%s:%s', yyyy, part.mm, part.dd, hh24, part.mi, part.ss),
                    '%Y-%m-%d %H:%M:%S') AS issued_at,
       year(issued_at)::INT AS issue_year,
       n_rows
FROM resolved
