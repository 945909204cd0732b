-- uses: lines
SELECT id, season, episode, character, text, text_w_direction FROM lines
