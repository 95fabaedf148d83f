-- uses: outline_vertices, outline_verdicts
SELECT row_no, Handle, (min(x) + max(x)) / 2 AS center_lon, (min(y) + max(y)) / 2 AS center_lat
FROM outline_verdicts JOIN outline_vertices USING (row_no)
WHERE verdict = 'usable' AND ring_no = 1
GROUP BY ALL
