-- uses: party_texts
SELECT load_id, side, shape, count(*) AS row_count, sum(len(elements))::BIGINT AS parties FROM party_texts GROUP BY ALL
