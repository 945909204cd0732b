-- uses: absences
WITH origin AS (
    SELECT 5.0 + 10.0 * floor((min(episodes_with_no_lines) - 5.0) / 10.0) AS o FROM (SELECT * FROM absences WHERE episodes_with_no_lines < 185)
), binned AS (
    SELECT greatest(ceil((episodes_with_no_lines - (SELECT o FROM origin)) / 10.0) - 1, 0)::BIGINT AS bin
    FROM (SELECT * FROM absences WHERE episodes_with_no_lines < 185)
), bins AS (
    SELECT unnest(generate_series(0, (SELECT max(bin) FROM binned))) AS bin
)
SELECT ((SELECT o FROM origin) + 10 * b.bin)::BIGINT AS bin_lo,
       ((SELECT o FROM origin) + 10 * b.bin + 10)::BIGINT AS bin_hi,
       (SELECT count(*) FROM binned x WHERE x.bin = b.bin)::BIGINT AS speakers
FROM bins b
