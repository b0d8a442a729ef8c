-- uses: crawled_columns
SELECT * FROM crawled_columns WHERE is_latest
