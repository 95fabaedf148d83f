WITH rings AS (
    SELECT row_no, generate_subscripts(outline, 1)::INT AS ring_no, unnest(outline) AS ring FROM parcels
), vertices AS (
    SELECT row_no, ring_no, generate_subscripts(ring, 1)::INT AS vertex_no, unnest(ring) AS vertex FROM rings
)
SELECT row_no, ring_no, vertex_no, vertex.x, vertex.y,
       (vertex.x BETWEEN -93 AND -88 AND vertex.y BETWEEN 36 AND 42) IS TRUE AS in_range
FROM vertices
