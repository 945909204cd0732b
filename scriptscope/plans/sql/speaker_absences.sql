-- uses: absences
SELECT clean_speaker, episodes_with_no_lines FROM absences
