-- uses: label_n
SELECT clean_speaker, total_lines, positive_lines, neutral_lines, negative_lines FROM label_n
