-- uses: outline_verdicts, outline_edges
WITH crossing AS (
    SELECT row_no
    FROM outline_edges e JOIN outline_edges f USING (row_no, ring_no)
    WHERE sign((e.x2 - e.x1) * (f.y1 - e.y1) - (e.y2 - e.y1) * (f.x1 - e.x1))
        * sign((e.x2 - e.x1) * (f.y2 - e.y1) - (e.y2 - e.y1) * (f.x2 - e.x1)) < 0
      AND sign((f.x2 - f.x1) * (e.y1 - f.y1) - (f.y2 - f.y1) * (e.x1 - f.x1))
        * sign((f.x2 - f.x1) * (e.y2 - f.y1) - (f.y2 - f.y1) * (e.x2 - f.x1)) < 0
)
SELECT *, CASE WHEN verdict = 'usable' THEN row_no IN (SELECT row_no FROM crossing) END AS self_crossing
FROM outline_verdicts
