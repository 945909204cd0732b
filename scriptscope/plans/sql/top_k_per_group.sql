-- uses: speaker_scores
SELECT * FROM (
    SELECT writer, clean_speaker, n, log_odds_weighted,
           rank() OVER (PARTITION BY writer ORDER BY round(log_odds_weighted, 6) DESC NULLS LAST)::INTEGER AS rank
    FROM speaker_scores
) WHERE rank <= 10
