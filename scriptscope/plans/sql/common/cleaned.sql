-- uses: pieces
SELECT *,
       regexp_replace(
           regexp_replace(stripped, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g'),
           '[\p{Z}\t\n\x{0B}\f\r\x{85}]+', ' ', 'g') AS squished
FROM (SELECT *, regexp_replace(raw_speaker, '\p{P}', '', 'g') AS stripped FROM pieces)
