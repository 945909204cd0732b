-- uses: lines, named
SELECT s.clean_speaker,
       count(rating) FILTER (p.clean_speaker IS NOT NULL) AS episodes_with,
       count(rating) FILTER (p.clean_speaker IS NULL) AS episodes_without,
       avg(rating) FILTER (p.clean_speaker IS NOT NULL) AS rating_with,
       avg(rating) FILTER (p.clean_speaker IS NULL) AS rating_without
FROM (SELECT DISTINCT clean_speaker FROM named) s
CROSS JOIN (SELECT season, episode, avg(imdb_rating) AS rating FROM lines GROUP BY ALL) e
LEFT JOIN (SELECT DISTINCT clean_speaker, season, episode FROM named) p
       ON p.clean_speaker = s.clean_speaker AND p.season = e.season AND p.episode = e.episode
GROUP BY s.clean_speaker
