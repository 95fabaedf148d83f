SELECT row_no, property_type,
       CASE WHEN isfinite(handle) AND handle = floor(handle) AND abs(handle) < 1e15
            THEN handle::BIGINT::VARCHAR END AS Handle
FROM maintained
