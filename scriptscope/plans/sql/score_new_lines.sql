-- uses: lines, line_sentiment, saved
SELECT l.id, s.sentiment, s.mixed, s.negative, s.neutral, s.positive
FROM lines l LEFT JOIN line_sentiment s ON l.id = s.id
WHERE l.id NOT IN (SELECT id FROM saved)
