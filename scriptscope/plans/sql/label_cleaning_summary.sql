-- uses: credits
SELECT clean_speaker, count(DISTINCT character)::BIGINT AS raw_labels, count(*)::BIGINT AS credits,
       count(DISTINCT id)::BIGINT AS lines
FROM credits GROUP BY clean_speaker
