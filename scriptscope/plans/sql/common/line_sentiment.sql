-- uses: lines
-- The lexicon rule per current line: p positive and q negative word hits.
SELECT id,
       CASE WHEN 3 * least(p, q) >= greatest(2 * p, 2 * q, 1) THEN 'MIXED'
            WHEN 2 * p >= greatest(2 * q, 1) THEN 'POSITIVE'
            WHEN 2 * q >= 1 THEN 'NEGATIVE'
            ELSE 'NEUTRAL' END AS sentiment,
       3.0 * least(p, q) / (2 * p + 2 * q + 3 * least(p, q) + 1) AS mixed,
       2.0 * q / (2 * p + 2 * q + 3 * least(p, q) + 1) AS negative,
       1.0 / (2 * p + 2 * q + 3 * least(p, q) + 1) AS neutral,
       2.0 * p / (2 * p + 2 * q + 3 * least(p, q) + 1) AS positive
FROM (
    SELECT t.id, count(*) FILTER (WHERE x.polarity > 0) AS p, count(*) FILTER (WHERE x.polarity < 0) AS q
    FROM (SELECT id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+(?:[''’][\p{L}\p{M}\p{N}]+)*')) AS word
          FROM lines) t
    LEFT JOIN (SELECT DISTINCT lower(word) AS word, polarity FROM sentiment_lexicon) x ON t.word = x.word
    GROUP BY t.id
)
