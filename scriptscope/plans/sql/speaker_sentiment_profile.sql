-- uses: profile
SELECT clean_speaker, total_lines, positive_lines, neutral_lines, negative_lines,
       perc_positive, perc_negative, perc_neutral, sentiment_ratio
FROM profile
