-- uses: resolved, aliases
SELECT a.alias_speaker_name, a.correct_name, coalesce(u.credits, 0)::BIGINT AS credits,
       NOT (regexp_matches(a.alias_speaker_name, '\p{P}')
            OR regexp_matches(a.alias_speaker_name, '\p{Lu}')
            OR regexp_matches(a.alias_speaker_name, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]|[\p{Z}\t\n\x{0B}\f\r\x{85}]$')
            OR regexp_matches(a.alias_speaker_name, '[\p{Z}\t\n\x{0B}\f\r\x{85}]{2}')
            OR regexp_matches(a.alias_speaker_name,
                '[\t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
       ) AS reachable
FROM aliases a
LEFT JOIN (SELECT alias_key, count(*) AS credits FROM resolved WHERE matched GROUP BY alias_key) u
       ON a.alias_speaker_name = u.alias_key
