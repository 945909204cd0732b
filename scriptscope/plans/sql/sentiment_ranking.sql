-- uses: profile
SELECT clean_speaker, total_lines, sentiment_ratio, sentiment_ratio > 1 AS net_positive,
       row_number() OVER (ORDER BY sentiment_ratio ASC NULLS LAST, clean_speaker)::BIGINT AS position
FROM profile WHERE total_lines > 500
