-- uses: speaker_n
SELECT clean_speaker, n, row_number() OVER (ORDER BY n DESC, clean_speaker)::BIGINT AS index_row
FROM speaker_n
