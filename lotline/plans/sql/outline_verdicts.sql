-- uses: outline_vertices
SELECT row_no, handle AS Handle,
       CASE WHEN coalesce(len(outline), 0) = 0 THEN 'missing'
            WHEN row_no IN (SELECT row_no FROM outline_vertices WHERE NOT in_range) THEN 'bad_vertex'
            WHEN list_min([coalesce(len(ring), 0) FOR ring IN outline]) < 4 THEN 'short_ring'
            WHEN list_bool_or([ring[1] <> ring[-1] FOR ring IN outline]) THEN 'open_ring'
            ELSE 'usable' END AS verdict
FROM parcels
