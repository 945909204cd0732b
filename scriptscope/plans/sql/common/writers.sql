-- uses: metadata
SELECT season, episode, writer, count(*)::BIGINT AS n FROM (
    SELECT season, episode,
           unnest(CASE WHEN writer IS NULL THEN [NULL::VARCHAR] ELSE string_split(writer, ';') END) AS writer
    FROM metadata
) GROUP BY season, episode, writer
