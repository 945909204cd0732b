-- uses: named, lines
SELECT clean_speaker,
       count(DISTINCT (season, episode))::BIGINT AS episodes_present,
       ((SELECT count(*) FROM (SELECT DISTINCT season, episode FROM lines))
        - count(DISTINCT (season, episode)))::BIGINT AS episodes_with_no_lines,
       min({'s': season, 'e': episode}).s AS first_season,
       min({'s': season, 'e': episode}).e AS first_episode,
       max({'s': season, 'e': episode}).s AS last_season,
       max({'s': season, 'e': episode}).e AS last_episode
FROM named GROUP BY clean_speaker
