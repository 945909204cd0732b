-- uses: credits
SELECT clean_speaker, season, episode, count(*)::BIGINT AS char_lines_per_episode
FROM credits GROUP BY clean_speaker, season, episode
