-- uses: credits, writers
SELECT c.id, c.piece, w.writer, c.season, c.episode, c.clean_speaker, w.n AS copies
FROM credits c JOIN writers w ON c.season = w.season AND c.episode = w.episode
