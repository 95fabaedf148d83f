-- uses: labelled_points
SELECT zoom::INT AS zoom,
       floor((lon + 180) / 360 * 2 ** zoom)::INT AS tile_x,
       floor((0.5 - ln(tan(pi() / 4 + radians(lat) / 2)) / (2 * pi())) * 2 ** zoom)::INT AS tile_y,
       count(*) AS n_parcels, count(*) FILTER (is_building) AS n_buildings, count(*) FILTER (is_lot) AS n_lots
FROM labelled_points, range(10, 19) AS zooms(zoom)
GROUP BY ALL
