-- uses: speaker_scores
SELECT writer, clean_speaker, n, log_odds_weighted,
       row_number() OVER (ORDER BY round(log_odds_weighted, 6) DESC NULLS LAST,
                          writer ASC NULLS FIRST, clean_speaker ASC NULLS FIRST)::INTEGER AS position
FROM speaker_scores WHERE n >= 100
