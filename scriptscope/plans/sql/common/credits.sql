-- uses: resolved
SELECT id, piece, season, episode, character, text,
       CASE WHEN resolved IS NULL THEN NULL
            ELSE array_to_string(list_transform(string_split(resolved, ' '),
                 lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') END AS clean_speaker
FROM resolved
