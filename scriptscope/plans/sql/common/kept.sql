-- uses: tokens
SELECT * FROM tokens t
WHERE NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = t.word)
  AND t.word NOT IN ('yeah', 'uh', 'hey', 'hum')
