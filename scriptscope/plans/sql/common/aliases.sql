SELECT alias_speaker_name, coalesce(correct_name, '') AS correct_name FROM speaker_aliases
