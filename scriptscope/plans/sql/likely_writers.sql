-- uses: metadata, kept
WITH credited AS (
    SELECT DISTINCT season, episode, trim(piece, E' \t\n\r\v\f') AS writer
    FROM (SELECT season, episode, unnest(string_split(writer, ';')) AS piece FROM metadata WHERE writer IS NOT NULL)
    WHERE trim(piece, E' \t\n\r\v\f') <> ''
), uses AS (
    SELECT season, episode, word, sum(n) AS n FROM kept GROUP BY ALL
), own AS (
    SELECT writer, word, sum(n) AS own FROM uses JOIN credited USING (season, episode) GROUP BY ALL
), sizes AS (
    SELECT writer, sum(own) AS size FROM own GROUP BY ALL
), everywhere AS (
    SELECT word, sum(n) AS a, sum(sum(n)) OVER () AS total FROM uses GROUP BY word
), unsigned AS (
    SELECT * FROM uses u WHERE NOT EXISTS (SELECT 1 FROM credited c WHERE c.season = u.season AND c.episode = u.episode)
), scores AS (
    SELECT season, episode, s.writer, sum(n)::BIGINT AS words, count(o.own) AS shared,
           sum(n * (ln((coalesce(o.own, 0) + a) / (s.size + total)) - ln(a / total))) / sum(n) AS score
    FROM unsigned JOIN everywhere USING (word) CROSS JOIN sizes s
    LEFT JOIN own o ON o.writer = s.writer AND o.word = unsigned.word
    GROUP BY season, episode, s.writer
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY season, episode ORDER BY round(score, 9) DESC, writer) AS position
    FROM scores WHERE shared > 0
)
SELECT season, episode, writer, words, score, position::INT AS position FROM placed WHERE position <= 3
