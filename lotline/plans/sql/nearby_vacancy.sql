-- uses: labelled_points, point_distances
SELECT p.row_no, VacStatus, count(other_no) AS n_near,
       count(*) FILTER (d.is_building) AS n_buildings, count(*) FILTER (d.is_lot) AS n_lots,
       min(metres) FILTER (d.is_building) AS nearest_building_m
FROM labelled_points p
LEFT JOIN (SELECT * FROM point_distances WHERE metres <= 100 AND row_no <> other_no) d USING (row_no)
GROUP BY ALL
