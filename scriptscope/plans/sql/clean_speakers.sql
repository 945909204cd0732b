-- uses: credits
SELECT id, piece, season, episode, character, text, clean_speaker FROM credits
