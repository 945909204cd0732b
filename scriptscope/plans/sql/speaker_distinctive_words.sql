-- uses: named
-- Kept words per named speaker, weighted log-odds over speakers, top 10 per speaker with ties.
SELECT clean_speaker, word, n, log_odds_weighted,
       row_number() OVER (PARTITION BY clean_speaker ORDER BY round(log_odds_weighted, 6) ASC NULLS LAST,
                          word ASC NULLS FIRST)::INTEGER AS position
FROM (
    SELECT *, rank() OVER (PARTITION BY clean_speaker ORDER BY round(log_odds_weighted, 6) DESC NULLS LAST) AS r
    FROM (
        SELECT clean_speaker, word, n,
               CASE WHEN y_w = total THEN NULL
                    WHEN n_i = y_iw THEN 'Infinity'::DOUBLE
                    ELSE (ln(y_iw / (n_i - y_iw)) - ln(y_w / (total - y_w))) / sqrt(1.0 / y_iw + 1.0 / y_w)
               END AS log_odds_weighted
        FROM (
            SELECT *,
                   sum(y_iw) OVER (PARTITION BY word) AS y_w,
                   sum(y_iw) OVER (PARTITION BY clean_speaker) AS n_i,
                   sum(y_iw) OVER () AS total
            FROM (SELECT *, (n + sum(n) OVER (PARTITION BY word))::DOUBLE AS y_iw
                  FROM (SELECT clean_speaker, word, count(*)::BIGINT AS n
                        FROM (SELECT clean_speaker,
                                     unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+(?:[''’][\p{L}\p{M}\p{N}]+)*')) AS word
                              FROM named) t
                        WHERE NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = t.word)
                          AND t.word NOT IN ('yeah', 'uh', 'hey', 'hum')
                        GROUP BY clean_speaker, word))
        )
    )
) WHERE r <= 10
