-- uses: classify_vacancy, outline_validation
-- Nothing is clipped here. A ring's area in a tile is the integral of its height, held to the tile, along its edges.
WITH rings AS (
    SELECT row_no, if(VacStatus LIKE '%Building', 'buildings', 'lots') AS layer,
        generate_subscripts(outline, 1) AS ring_no, unnest(outline) AS ring
    FROM parcels JOIN classify_vacancy USING (row_no) JOIN outline_validation USING (row_no)
    WHERE VacStatus <> 'Not Vacant' AND verdict = 'usable' AND NOT self_crossing
),
planar AS (
    SELECT row_no, layer, ring_no,
        [6378137 * (pi() + radians(p.x)) FOR p IN ring] AS xs,
        [6378137 * (pi() - ln(tan(pi() / 4 + radians(p.y) / 2))) FOR p IN ring] AS ys
    FROM rings
),
zooms AS (
    SELECT *, 2 * pi() * 6378137 / 2 ** zoom AS side
    FROM (SELECT *, unnest(range(10, 19)) AS zoom FROM planar WHERE ring_no = 1)
),
tile_columns AS (
    SELECT *, unnest(range(floor(list_min(xs) / side)::BIGINT, floor(list_max(xs) / side)::BIGINT + 1)) AS tile_x
    FROM zooms
),
tiles AS (
    SELECT row_no, zoom, side, tile_x,
        unnest(range(floor(list_min(ys) / side)::BIGINT, floor(list_max(ys) / side)::BIGINT + 1)) AS tile_y
    FROM tile_columns
),
edges AS (
    SELECT row_no, layer, ring_no,
        unnest(xs[:-2]) AS ax, unnest(ys[:-2]) AS ay, unnest(xs[2:]) AS bx, unnest(ys[2:]) AS b_y
    FROM planar
),
held AS (
    SELECT *,
        least(greatest(ax - tile_x * side, 0), side) AS x1,
        least(greatest(bx - tile_x * side, 0), side) AS x2,
        ay - tile_y * side + (x1 - (ax - tile_x * side)) * (b_y - ay) / (bx - ax) AS y1,
        ay - tile_y * side + (x2 - (ax - tile_x * side)) * (b_y - ay) / (bx - ax) AS y2,
        least(greatest(y1, 0), side) AS h1,
        least(greatest(y2, 0), side) AS h2
    FROM edges JOIN tiles USING (row_no)
    WHERE ax <> bx
),
areas AS (
    SELECT row_no, zoom, tile_x, tile_y, layer, ring_no, abs(sum((x2 - x1) * if(
        y1 = y2, h1, ((h2 - h1) * (h2 + h1) / 2 + side * (greatest(y2, side) - greatest(y1, side))) / (y2 - y1)
    ))) AS area
    FROM held
    GROUP BY ALL
)
SELECT row_no, zoom::INTEGER AS zoom, tile_x::INTEGER AS tile_x, tile_y::INTEGER AS tile_y, layer,
    sum(if(ring_no = 1, area, -area)) AS piece_sqm
FROM areas
GROUP BY ALL
HAVING piece_sqm >= 0.01
