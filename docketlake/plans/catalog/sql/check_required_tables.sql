-- uses: latest_crawl
SELECT database_name, (5 - len(absent))::INTEGER AS found, absent AS missing, if(absent = [], 'pass', 'fail') AS status
FROM (SELECT database_name,
             [t FOR t IN ['case_types', 'final_cases', 'final_defendants', 'final_plaintiffs', 'source_data']
              IF NOT list_contains(present, t)] AS absent
      FROM (SELECT database_name, list(if(schema_name = 'court', table_name, '')) AS present FROM latest_crawl GROUP BY ALL))
