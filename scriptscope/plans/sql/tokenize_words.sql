-- uses: tokens
SELECT id, piece, season, episode, word, n FROM tokens
