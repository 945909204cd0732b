-- uses: lines
SELECT * FROM (
    SELECT coalesce(l.id, s.id) AS id,
           CASE WHEN l.id IS NULL THEN 'orphan'
                WHEN s.id IS NULL THEN 'unscored'
                WHEN s.labelled = 0 THEN 'failed'
                WHEN s.score_rows >= 2 THEN 'repeated' END AS status,
           coalesce(s.score_rows, 0)::BIGINT AS score_rows
    FROM (SELECT id FROM lines) l
    FULL OUTER JOIN (SELECT id, count(*) AS score_rows, count(sentiment) AS labelled FROM line_scores GROUP BY id) s
      ON l.id = s.id
) WHERE status IS NOT NULL
