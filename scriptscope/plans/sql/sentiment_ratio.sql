-- uses: profile
SELECT clean_speaker, sentiment_ratio FROM profile
