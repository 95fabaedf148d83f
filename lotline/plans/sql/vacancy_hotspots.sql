-- uses: point_distances
WITH RECURSIVE near AS (
    SELECT row_no, other_no FROM point_distances WHERE both_vacant AND metres <= 60
), density AS (
    SELECT row_no, count(*) AS n_close FROM near GROUP BY row_no
), reached(origin, row_no) AS (
    SELECT row_no, row_no FROM density WHERE n_close >= 10
    UNION
    SELECT origin, other_no
    FROM reached JOIN near USING (row_no) JOIN density d ON d.row_no = other_no
    WHERE n_close >= 10 AND origin < other_no
), cores AS (
    SELECT row_no AS other_no, min(origin) AS hotspot FROM reached GROUP BY row_no
)
SELECT row_no, n_close,
       CASE WHEN n_close >= 10 THEN 'core' WHEN count(hotspot) > 0 THEN 'border' ELSE 'noise' END AS point_kind,
       min(hotspot) AS hotspot_id
FROM density JOIN near USING (row_no) LEFT JOIN cores USING (other_no)
GROUP BY row_no, n_close
