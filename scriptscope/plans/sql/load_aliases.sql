SELECT alias_speaker_name, coalesce(correct_name, '') AS correct_name,
       coalesce(correct_name, '') = '' AS suppressed
FROM speaker_aliases
