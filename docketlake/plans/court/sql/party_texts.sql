-- Both party texts of every raw row, with their shape and their elements.
SELECT source_id, load_id, side,
       CASE WHEN coalesce(body, '') IN ('', 'NA') THEN 'missing'
            WHEN NOT json_valid(body) THEN 'invalid'
            WHEN json_type(body) = 'OBJECT' THEN 'object'
            WHEN json_type(body) <> 'ARRAY' THEN 'scalar'
            WHEN json_array_length(body) = 0 THEN 'empty_array'
            ELSE 'array' END AS shape,
       CASE WHEN shape = 'array' THEN json_extract(body, '$[*]')
            WHEN shape IN ('object', 'scalar') THEN [body::JSON]
            ELSE [] END AS elements
FROM (SELECT source_id, load_id, unnest(['defendant', 'plaintiff']) AS side, unnest([defendant, plaintiff]) AS body
      FROM source_data)
