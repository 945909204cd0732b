-- uses: lines, writers, saved
WITH scored AS (
    SELECT l.season, l.episode, s.sentiment
    FROM lines l JOIN saved s ON l.id = s.id
    WHERE s.sentiment IS NOT NULL
), counts AS (
    SELECT w.writer,
           sum(w.n)::BIGINT AS total_lines,
           sum(w.n) FILTER (WHERE c.sentiment = 'POSITIVE')::BIGINT AS positive_lines,
           sum(w.n) FILTER (WHERE c.sentiment = 'NEUTRAL')::BIGINT AS neutral_lines,
           sum(w.n) FILTER (WHERE c.sentiment = 'NEGATIVE')::BIGINT AS negative_lines
    FROM scored c JOIN writers w ON c.season = w.season AND c.episode = w.episode
    GROUP BY w.writer
)
SELECT writer, total_lines,
       coalesce(positive_lines, 0) AS positive_lines,
       coalesce(neutral_lines, 0) AS neutral_lines,
       coalesce(negative_lines, 0) AS negative_lines,
       coalesce(positive_lines, 0)::DOUBLE / total_lines AS perc_positive,
       coalesce(negative_lines, 0)::DOUBLE / total_lines AS perc_negative,
       coalesce(neutral_lines, 0)::DOUBLE / total_lines AS perc_neutral,
       CASE WHEN coalesce(negative_lines, 0) > 0 THEN coalesce(positive_lines, 0)::DOUBLE / negative_lines
            WHEN coalesce(positive_lines, 0) > 0 THEN 'Infinity'::DOUBLE END AS sentiment_ratio
FROM counts
