-- The edges of the usable outlines, in degrees.
-- uses: outline_vertices, outline_verdicts
SELECT row_no, Handle, a.ring_no, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
FROM outline_verdicts
JOIN outline_vertices a USING (row_no)
JOIN outline_vertices b USING (row_no, ring_no)
WHERE verdict = 'usable' AND b.vertex_no = a.vertex_no + 1 AND (a.x <> b.x OR a.y <> b.y)
