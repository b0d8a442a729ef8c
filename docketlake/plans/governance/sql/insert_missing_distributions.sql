-- uses: accepted_submissions
WITH offered AS (
    SELECT *, generate_subscripts(distributions, 1)::INTEGER AS position, unnest(distributions) AS offer FROM accepted_submissions
), seen AS (
    SELECT source_identifier, unnest(distributions).download_url AS url, 0 AS turn FROM dataset
    UNION ALL
    SELECT source_identifier, offer.download_url, turn FROM offered
)
SELECT submission_id, position, source_identifier, unnest(offer)
FROM offered o ANTI JOIN seen s ON s.source_identifier = o.source_identifier AND s.url = offer.download_url AND s.turn < o.turn
WHERE offer IS NOT NULL
