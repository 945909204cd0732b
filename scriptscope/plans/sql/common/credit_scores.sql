-- uses: credits, saved
SELECT coalesce(c.id, s.id) AS id, c.piece, c.clean_speaker,
       s.sentiment, s.mixed, s.negative, s.neutral, s.positive
FROM credits c FULL OUTER JOIN saved s ON c.id = s.id
