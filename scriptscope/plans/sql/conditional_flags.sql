-- uses: speaker_n, absences
SELECT s.clean_speaker,
       CASE WHEN row_number() OVER (ORDER BY s.n DESC, s.clean_speaker) <= 10 THEN 1 ELSE 0 END::INTEGER AS main_character,
       CASE WHEN a.episodes_with_no_lines > 0 THEN 1 ELSE 0 END::INTEGER AS absent_flag
FROM speaker_n s JOIN absences a ON s.clean_speaker = a.clean_speaker
