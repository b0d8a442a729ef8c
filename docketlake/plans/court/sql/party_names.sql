-- uses: curated_parties
SELECT DISTINCT side, row_id, names[1] AS party
FROM (SELECT *, [upper(trim(regexp_replace(t, ' +', ' ', 'g'), ' ')) FOR t IN [org_name, name] IF trim(t, ' ') <> ''] AS names
      FROM curated_parties)
WHERE len(names) > 0
