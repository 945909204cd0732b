-- uses: profile
SELECT clean_speaker, sentiment_ratio,
       row_number() OVER (ORDER BY sentiment_ratio ASC NULLS LAST, clean_speaker)::BIGINT AS position
FROM profile
