-- uses: party_texts
-- Keys and values are reversed so that the last of a repeated key is found first.
WITH members AS (
    SELECT source_id, side, position, list_reverse(json_keys(party)) AS keys, list_reverse(party ->> '$.*') AS texts
    FROM (SELECT source_id, side, generate_subscripts(elements, 1)::INTEGER AS position, unnest(elements) AS party
          FROM party_texts)
), picked AS (
    SELECT *, [texts[list_position(keys, k)] FOR k IN [
               'Name', 'City', 'State', 'Zip Code', 'Address', 'Address1', 'Amount', 'Party No.', 'Party Type',
               'Business or Organization Name', 'Removal Date']] AS v
    FROM members
)
SELECT source_id, side, position, v[1] AS name, v[2] AS city, v[3] AS state, v[4] AS zip, v[5] AS address,
       v[6] AS address_ln1, v[7] AS address_ln2, v[8] AS party_num, v[9] AS role, v[10] AS org_name,
       CASE WHEN d.y > '0000' THEN try(make_date(d.y::INTEGER, d.m::INTEGER, d.d::INTEGER)) END AS removal_date
FROM (SELECT *, regexp_extract(v[11], '^ *(\d\d?)[-/.](\d\d?)[-/.](\d{4})(?:\D|$)', ['m', 'd', 'y']) AS d FROM picked)
