-- uses: keyed_rows
SELECT source_table,
       CASE WHEN Handle IS NULL THEN 'null_key'
            WHEN NOT regexp_full_match(Handle, '1[0-9]{10}') THEN 'malformed_key'
            WHEN undated THEN 'no_date'
            WHEN unknown_service THEN 'unknown_service'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows
FROM keyed_rows
GROUP BY ALL
