-- uses: lines
SELECT season, episode, count(*)::BIGINT AS lines FROM lines GROUP BY season, episode
