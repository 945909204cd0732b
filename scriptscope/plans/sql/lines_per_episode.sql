-- uses: per_episode
SELECT clean_speaker, season, episode, char_lines_per_episode FROM per_episode
