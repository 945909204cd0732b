-- uses: speaker_scores
SELECT writer, clean_speaker, n, log_odds_weighted FROM speaker_scores
