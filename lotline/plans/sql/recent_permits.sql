-- uses: keyed_permits
SELECT Handle,
       bool_or(permit_kind = 'demolition') AS PrmDemo,
       bool_or(permit_kind = 'building') AS PrmBldg,
       bool_or(permit_kind = 'occupancy') AS PrmOcc
FROM keyed_permits
WHERE issue_year >= 2016 AND permit_kind IN ('demolition', 'building', 'occupancy')
GROUP BY Handle
