-- uses: labelled_handles, keyed_bills, keyed_permits
SELECT Handle, VacStatus, rule_no,
       list_sort(ARRAY(SELECT DISTINCT survey_year FROM surveys s
                       WHERE s.handle = h.Handle AND survey_year IS NOT NULL)) AS survey_years,
       list_sort(ARRAY(SELECT DISTINCT bill_year FROM keyed_bills b
                       WHERE b.Handle = h.Handle AND unpaid AND bill_year IS NOT NULL)) AS unpaid_years,
       list_sort(ARRAY(SELECT DISTINCT issued_at::DATE::VARCHAR || ' ' || permit_kind FROM keyed_permits p
                       WHERE p.Handle = h.Handle AND issued_at IS NOT NULL
                         AND permit_kind IN ('demolition', 'building', 'occupancy'))) AS permit_history
FROM labelled_handles h
WHERE VacStatus <> 'Not Vacant'
