-- uses: lines, named, saved
WITH places AS (
    SELECT season, episode, row_number() OVER (ORDER BY season, episode) AS place, count(*) OVER () AS total
    FROM (SELECT DISTINCT season, episode FROM lines)
), moods AS (
    SELECT n.clean_speaker, p.place, p.total, s.positive - s.negative AS mood
    FROM named n JOIN saved s ON s.id = n.id AND s.sentiment IS NOT NULL
    JOIN places p ON p.season = n.season AND p.episode = n.episode
), means AS (
    SELECT clean_speaker, any_value(total) AS total, count(*) AS credits, count(DISTINCT place) AS episodes,
           avg(place) AS mean_place, avg(mood) AS mean_mood
    FROM moods GROUP BY clean_speaker
), slopes AS (
    SELECT clean_speaker, sum((place - mean_place) ** 2) AS spread,
           sum((place - mean_place) * (mood - mean_mood)) / nullif(sum((place - mean_place) ** 2), 0) AS slope
    FROM moods JOIN means USING (clean_speaker) GROUP BY clean_speaker
), errors AS (
    SELECT clean_speaker, sum((mood - mean_mood - slope * (place - mean_place)) ** 2) AS squares
    FROM moods JOIN means USING (clean_speaker) JOIN slopes USING (clean_speaker) GROUP BY clean_speaker
)
SELECT clean_speaker, credits, episodes, round(mean_mood, 6) AS mean_mood,
       round(CASE WHEN episodes > 1 THEN slope * (total - 1) END, 6) AS trend,
       round(CASE WHEN episodes > 2 THEN (total - 1) * sqrt(squares / (credits - 2) / spread) END, 6) AS trend_error
FROM means JOIN slopes USING (clean_speaker) JOIN errors USING (clean_speaker)
