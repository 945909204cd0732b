-- uses: credit_writers
SELECT id, piece, writer, season, episode, clean_speaker, copies FROM credit_writers
