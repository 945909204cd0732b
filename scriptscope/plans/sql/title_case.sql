-- uses: resolved
SELECT resolved,
       array_to_string(list_transform(string_split(resolved, ' '),
           lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS titled
FROM (SELECT DISTINCT resolved FROM resolved WHERE resolved IS NOT NULL)
