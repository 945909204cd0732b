-- uses: word_scores
SELECT writer, word, n, log_odds_weighted,
       row_number() OVER (PARTITION BY writer ORDER BY round(log_odds_weighted, 6) ASC NULLS LAST,
                          word ASC NULLS FIRST)::INTEGER AS position
FROM (
    SELECT *, rank() OVER (PARTITION BY writer ORDER BY round(log_odds_weighted, 6) DESC NULLS LAST) AS r
    FROM word_scores
) WHERE r <= 10
