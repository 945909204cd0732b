-- uses: lines, credits
SELECT writer, clean_speaker,
       count(DISTINCT place) FILTER (wrote) AS own_episodes,
       count(DISTINCT place) FILTER (NOT wrote) AS other_episodes,
       count(*) FILTER (wrote AND hit) AS own_lines,
       count(*) FILTER (NOT wrote AND hit) AS other_lines,
       CASE WHEN own_episodes > 0 THEN own_lines / count(*) FILTER (wrote) END AS own_share,
       CASE WHEN other_episodes > 0 THEN other_lines / count(*) FILTER (NOT wrote) END AS other_share
FROM (
    SELECT r.writer, r.clean_speaker, (c.season, c.episode) AS place,
           coalesce(c.clean_speaker = r.clean_speaker, false) AS hit,
           list_contains(coalesce(e.writers, []), r.writer) AS wrote
    FROM writer_roles r, credits c
    JOIN (
        SELECT season, episode, list(DISTINCT trim(piece, E' \t\n')) AS writers
        FROM (SELECT season, episode, unnest(string_split(coalesce(writer, ''), ';')) AS piece FROM lines)
        GROUP BY ALL
    ) e USING (season, episode)
) GROUP BY writer, clean_speaker
