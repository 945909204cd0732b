-- uses: lines
SELECT *,
       replace(replace(replace(replace(lower(character), '&', ', '), ', and ', ', '), ' and ', ', '), '/', ', ') AS unified
FROM lines
