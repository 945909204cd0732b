-- uses: cleaned
SELECT id, piece, raw_speaker, stripped FROM cleaned
