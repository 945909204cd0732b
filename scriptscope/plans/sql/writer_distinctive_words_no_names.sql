-- uses: writers, kept, named
WITH name_words AS (
    SELECT DISTINCT unnest(regexp_extract_all(lower(clean_speaker), '[\p{L}\p{M}\p{N}]+(?:[''’][\p{L}\p{M}\p{N}]+)*')) AS word
    FROM named
), kept_no_names AS (
    SELECT * FROM kept k WHERE NOT EXISTS (SELECT 1 FROM name_words x WHERE x.word = k.word)
), pairs AS (
    SELECT coalesce(w.season, k.season) AS season, coalesce(w.episode, k.episode) AS episode,
           w.writer, k.word, sum(coalesce(w.n, 1) * coalesce(k.n, 1))::BIGINT AS n
    FROM writers w FULL OUTER JOIN kept_no_names k ON w.season = k.season AND w.episode = k.episode
    GROUP BY ALL
), counts AS (
    SELECT writer, word, sum(n)::BIGINT AS n FROM pairs GROUP BY writer, word
), scored AS (
    SELECT writer, word, n,
           CASE WHEN y_w = total THEN NULL
                WHEN n_i = y_iw THEN 'Infinity'::DOUBLE
                ELSE (ln(y_iw / (n_i - y_iw)) - ln(y_w / (total - y_w))) / sqrt(1.0 / y_iw + 1.0 / y_w)
           END AS log_odds_weighted
    FROM (
        SELECT *,
               sum(y_iw) OVER (PARTITION BY word) AS y_w,
               sum(y_iw) OVER (PARTITION BY writer) AS n_i,
               sum(y_iw) OVER () AS total
        FROM (SELECT *, (n + sum(n) OVER (PARTITION BY word))::DOUBLE AS y_iw FROM counts)
    )
)
SELECT writer, word, n, log_odds_weighted,
       row_number() OVER (PARTITION BY writer ORDER BY round(log_odds_weighted, 6) ASC NULLS LAST,
                          word ASC NULLS FIRST)::INTEGER AS position
FROM (
    SELECT *, rank() OVER (PARTITION BY writer ORDER BY round(log_odds_weighted, 6) DESC NULLS LAST) AS r
    FROM scored
) WHERE r <= 10
