-- Valid saved scores, one row per id (rows of an id are identical).
SELECT DISTINCT id, sentiment, mixed, negative, neutral, positive FROM line_scores
WHERE id IS NOT NULL AND (
    sentiment IS NULL OR (
        sentiment IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL', 'MIXED')
        AND mixed BETWEEN 0 AND 1 AND negative BETWEEN 0 AND 1
        AND neutral BETWEEN 0 AND 1 AND positive BETWEEN 0 AND 1
        AND abs(mixed + negative + neutral + positive - 1) <= 1e-6))
