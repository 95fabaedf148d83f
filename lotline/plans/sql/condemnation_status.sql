-- States and kinds of inspection notice, as in the library's code lists.
SELECT handle AS Handle,
       true AS Condemn,
       CASE status_code
           WHEN 'B' THEN 'Boarded Up'
           WHEN 'L' THEN 'Lifted'
           WHEN 'R' THEN 'Rehab'
           WHEN 'W' THEN 'Wrecked'
       END AS CndStatus,
       CASE inspect_type
           WHEN 'CB' THEN 'Notice to Board Up'
           WHEN 'CD' THEN 'Condemned to be Demolished'
           WHEN 'CE' THEN 'Emergency Condemnation'
           WHEN 'CF' THEN 'Condmened for Occupancy'
           WHEN 'CO' THEN 'Condemned Secured for Year'
           WHEN 'CV' THEN 'Condemned to Vacate'
           WHEN 'LB' THEN 'Notice to Board Up - LRA'
           WHEN 'LD' THEN 'Condemned to be Demolished - LRA'
           WHEN 'LE' THEN 'Emergency Condemnation - LRA'
           WHEN 'LF' THEN 'Condemned for Occupancy - LRA'
           WHEN 'NE' THEN 'Emergency Secure'
           WHEN 'SG' THEN 'Sign'
           WHEN 'XX' THEN 'Emergency Board Up'
       END AS CndType
FROM condemnations
QUALIFY row_number() OVER (PARTITION BY handle ORDER BY row_no) = 1
