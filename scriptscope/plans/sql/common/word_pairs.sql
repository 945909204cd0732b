-- uses: writers, kept
SELECT coalesce(w.season, k.season) AS season, coalesce(w.episode, k.episode) AS episode,
       w.writer, k.word, sum(coalesce(w.n, 1) * coalesce(k.n, 1))::BIGINT AS n
FROM writers w FULL OUTER JOIN kept k ON w.season = k.season AND w.episode = k.episode
GROUP BY ALL
