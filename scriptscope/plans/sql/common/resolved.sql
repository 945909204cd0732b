-- uses: cleaned, aliases
SELECT c.*,
       a.alias_speaker_name AS alias_key,
       a.alias_speaker_name IS NOT NULL AS matched,
       CASE WHEN a.alias_speaker_name IS NOT NULL THEN a.correct_name ELSE c.squished END AS resolved
FROM cleaned c LEFT JOIN aliases a ON c.squished = a.alias_speaker_name
