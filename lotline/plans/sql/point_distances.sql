-- Haversine distances between all labelled points less than about 110 metres apart in latitude.
-- uses: labelled_points
SELECT a.row_no, b.row_no AS other_no, b.is_building, b.is_lot,
       a.VacStatus <> 'Not Vacant' AND b.VacStatus <> 'Not Vacant' AS both_vacant,
       2 * 6371008.8 * asin(sqrt(
           sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) AS metres
FROM labelled_points a JOIN labelled_points b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
