-- uses: speaker_scores
SELECT writer, clean_speaker, log_odds_weighted,
       row_number() OVER (PARTITION BY writer ORDER BY round(log_odds_weighted, 6) ASC NULLS LAST,
                          clean_speaker ASC NULLS FIRST)::INTEGER AS position
FROM (
    SELECT *, rank() OVER (PARTITION BY writer ORDER BY round(log_odds_weighted, 6) DESC NULLS LAST) AS r
    FROM speaker_scores
) WHERE r <= 10
