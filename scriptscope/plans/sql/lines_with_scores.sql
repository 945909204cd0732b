-- uses: credit_scores
SELECT id, piece, clean_speaker, sentiment, mixed, negative, neutral, positive FROM credit_scores
