-- uses: pieces
SELECT id, piece, season, episode, raw_speaker FROM pieces
