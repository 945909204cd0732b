-- uses: speaker_n
SELECT clean_speaker, n FROM speaker_n
