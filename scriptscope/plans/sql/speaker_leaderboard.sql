-- uses: speaker_n
SELECT clean_speaker, n, index_row, CASE WHEN index_row <= 10 THEN 1 ELSE 0 END::INTEGER AS main_character
FROM (SELECT *, row_number() OVER (ORDER BY n DESC, clean_speaker)::BIGINT AS index_row FROM speaker_n)
