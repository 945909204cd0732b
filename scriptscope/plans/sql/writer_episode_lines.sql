-- uses: writers, per_episode
SELECT coalesce(w.season, p.season) AS season, coalesce(w.episode, p.episode) AS episode,
       w.writer, w.n, p.clean_speaker, p.char_lines_per_episode
FROM writers w FULL OUTER JOIN per_episode p ON w.season = p.season AND w.episode = p.episode
