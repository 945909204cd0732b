-- uses: saved
SELECT id, sentiment, mixed, negative, neutral, positive FROM saved
