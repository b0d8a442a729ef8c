SELECT dataset_id, unnest(file) FROM (SELECT dataset_id, unnest(distributions) AS file FROM dataset) WHERE file IS NOT NULL
