-- uses: metadata
SELECT season, episode, episode_name, director, writer, imdb_rating, lines FROM metadata
