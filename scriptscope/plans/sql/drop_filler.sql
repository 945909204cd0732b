-- uses: kept
SELECT id, piece, season, episode, word, n FROM kept
