-- The series in powers of longitude (Redfearn, 1948), with Helmert's meridian arc. It is derived
-- differently from the job's series, and agrees with it to a few micrometres within the range.
-- uses: outline_vertices
WITH angles AS (
    SELECT *, CASE WHEN in_range THEN radians(y) END AS phi, radians(35 + 50 / 60) AS phi0,
           1 / 298.257222101::DOUBLE AS f, f * (2 - f) AS e2, f / (2 - f) AS n
    FROM outline_vertices
), terms AS (
    SELECT *, radians(x + 90.5) * cos(phi) AS w, tan(phi) ** 2 AS t2,
           6378137 / sqrt(1 - e2 * sin(phi) ** 2) AS nu, 1 + e2 / (1 - e2) * cos(phi) ** 2 AS psi,
           6378137 / (1 + n) * (
               (1 + n ** 2 / 4 + n ** 4 / 64) * (phi - phi0)
               - 3 / 2 * (n - n ** 3 / 8) * (sin(2 * phi) - sin(2 * phi0))
               + 15 / 16 * (n ** 2 - n ** 4 / 4) * (sin(4 * phi) - sin(4 * phi0))
               - 35 / 48 * n ** 3 * (sin(6 * phi) - sin(6 * phi0))
               + 315 / 512 * n ** 4 * (sin(8 * phi) - sin(8 * phi0))) AS arc
    FROM angles
)
SELECT row_no, ring_no, vertex_no,
       3937 / 1200 * (250000 + 14999 / 15000 * nu * (
           w + w ** 3 / 6 * (psi - t2)
           + w ** 5 / 120 * (4 * psi ** 3 * (1 - 6 * t2) + psi ** 2 * (1 + 8 * t2) - 2 * psi * t2 + t2 ** 2)
           + w ** 7 / 5040 * (61 - 479 * t2 + 179 * t2 ** 2 - t2 ** 3))) AS x_ft,
       3937 / 1200 * 14999 / 15000 * (arc + nu * tan(phi) * (
           w ** 2 / 2 + w ** 4 / 24 * (4 * psi ** 2 + psi - t2)
           + w ** 6 / 720 * (8 * psi ** 4 * (11 - 24 * t2) - 28 * psi ** 3 * (1 - 6 * t2)
                             + psi ** 2 * (1 - 32 * t2) - 2 * psi * t2 + t2 ** 2)
           + w ** 8 / 40320 * (1385 - 3111 * t2 + 543 * t2 ** 2 - t2 ** 3))) AS y_ft
FROM terms
