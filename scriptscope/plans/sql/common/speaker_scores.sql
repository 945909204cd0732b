-- uses: writer_speaker_n
-- Weighted log-odds of speakers (features) per writer (sets).
SELECT writer, clean_speaker, n,
       CASE WHEN y_w = total THEN NULL
            WHEN n_i = y_iw THEN 'Infinity'::DOUBLE
            ELSE (ln(y_iw / (n_i - y_iw)) - ln(y_w / (total - y_w))) / sqrt(1.0 / y_iw + 1.0 / y_w)
       END AS log_odds_weighted
FROM (
    SELECT *,
           sum(y_iw) OVER (PARTITION BY clean_speaker) AS y_w,
           sum(y_iw) OVER (PARTITION BY writer) AS n_i,
           sum(y_iw) OVER () AS total
    FROM (SELECT *, (n + sum(n) OVER (PARTITION BY clean_speaker))::DOUBLE AS y_iw FROM writer_speaker_n)
)
