-- uses: reproject_outlines, outline_centers
WITH rings AS (
    SELECT row_no, ring_no,
           abs(sum((b.x_ft - a.x_ft) * (b.y_ft + a.y_ft) / 2)) AS area,
           sum(sqrt((b.x_ft - a.x_ft) ** 2 + (b.y_ft - a.y_ft) ** 2)) AS length
    FROM reproject_outlines a JOIN reproject_outlines b USING (row_no, ring_no)
    WHERE b.vertex_no = a.vertex_no + 1
    GROUP BY ALL
)
SELECT row_no, Handle, sum(CASE WHEN ring_no = 1 THEN area ELSE -area END) AS area_sqft, sum(length) AS perimeter_ft,
       center_lon, center_lat
FROM outline_centers JOIN rings USING (row_no)
GROUP BY ALL
