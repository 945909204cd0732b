-- uses: per_episode
SELECT clean_speaker, season, episode, char_lines_per_episode,
       row_number() OVER (ORDER BY season, episode, clean_speaker NULLS LAST)::BIGINT AS position
FROM per_episode
