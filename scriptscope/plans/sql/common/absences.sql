-- uses: named, lines
SELECT clean_speaker,
       ((SELECT count(*) FROM (SELECT DISTINCT season, episode FROM lines))
        - count(DISTINCT (season, episode)))::BIGINT AS episodes_with_no_lines
FROM named GROUP BY clean_speaker
