-- uses: credits
SELECT id, piece, season, episode, word, count(*)::BIGINT AS n FROM (
    SELECT id, piece, season, episode,
           unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+(?:[''’][\p{L}\p{M}\p{N}]+)*')) AS word
    FROM credits
) GROUP BY id, piece, season, episode, word
