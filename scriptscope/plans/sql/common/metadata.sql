-- uses: lines
SELECT season, episode, episode_name, director, writer, imdb_rating, count(*)::BIGINT AS lines
FROM lines GROUP BY season, episode, episode_name, director, writer, imdb_rating
