-- uses: outline_edges
WITH both_ways AS (
    SELECT row_no, Handle, x1, y1, x2, y2 FROM outline_edges
    UNION SELECT row_no, Handle, x2, y2, x1, y1 FROM outline_edges
)
SELECT a.row_no AS row_a, b.row_no AS row_b, a.Handle AS handle_a, b.Handle AS handle_b, count(*) // 2 AS n_edges
FROM both_ways a JOIN both_ways b USING (x1, y1, x2, y2)
WHERE a.row_no < b.row_no
GROUP BY ALL
