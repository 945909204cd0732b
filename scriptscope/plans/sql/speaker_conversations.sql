-- uses: lines, named, saved
SELECT speaker_a, speaker_b, count(*) AS exchanges,
       count(*) FILTER (sentiment = 'POSITIVE') AS positive_replies,
       count(*) FILTER (sentiment = 'NEGATIVE') AS negative_replies,
       CASE WHEN negative_replies > 0 THEN positive_replies / negative_replies
            WHEN positive_replies > 0 THEN 'Infinity'::DOUBLE END AS sentiment_ratio
FROM (
    SELECT DISTINCT t.id, least(a.clean_speaker, b.clean_speaker) AS speaker_a,
           greatest(a.clean_speaker, b.clean_speaker) AS speaker_b
    FROM (SELECT id, lead(id) OVER (PARTITION BY season, episode ORDER BY id) AS reply FROM lines) t
    JOIN named a ON a.id = t.id
    JOIN named b ON b.id = t.reply AND b.clean_speaker <> a.clean_speaker
) pairs
JOIN (SELECT id, lead(id) OVER (PARTITION BY season, episode ORDER BY id) AS reply FROM lines) r ON r.id = pairs.id
LEFT JOIN saved ON saved.id = r.reply
GROUP BY speaker_a, speaker_b
