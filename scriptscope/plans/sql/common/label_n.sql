-- uses: credit_scores
SELECT clean_speaker,
       count(*)::BIGINT AS total_lines,
       count(*) FILTER (WHERE sentiment = 'POSITIVE')::BIGINT AS positive_lines,
       count(*) FILTER (WHERE sentiment = 'NEUTRAL')::BIGINT AS neutral_lines,
       count(*) FILTER (WHERE sentiment = 'NEGATIVE')::BIGINT AS negative_lines
FROM credit_scores WHERE sentiment IS NOT NULL AND clean_speaker <> ''
GROUP BY clean_speaker
