-- uses: lines
SELECT id, season, episode, character, text, text_w_direction, episode_name, director, writer,
       imdb_rating, ingested_at, versions::BIGINT AS versions
FROM lines
