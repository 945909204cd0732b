-- uses: label_n
SELECT *,
       positive_lines::DOUBLE / total_lines AS perc_positive,
       negative_lines::DOUBLE / total_lines AS perc_negative,
       neutral_lines::DOUBLE / total_lines AS perc_neutral,
       CASE WHEN negative_lines > 0 THEN positive_lines::DOUBLE / negative_lines
            WHEN positive_lines > 0 THEN 'Infinity'::DOUBLE END AS sentiment_ratio
FROM label_n
