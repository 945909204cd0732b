-- uses: unified
SELECT id, season, episode, character, text,
       unnest(parts) AS raw_speaker,
       unnest(generate_series(0, len(parts) - 1))::INTEGER AS piece
FROM (
    SELECT *, CASE WHEN unified IS NULL THEN [NULL::VARCHAR] ELSE string_split(unified, ',') END AS parts
    FROM unified
)
