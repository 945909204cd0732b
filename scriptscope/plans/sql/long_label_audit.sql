-- uses: credits
SELECT id, piece, character, clean_speaker, length(clean_speaker)::INTEGER AS name_length
FROM credits WHERE length(clean_speaker) > 20
