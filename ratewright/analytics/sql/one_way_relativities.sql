-- uses: accqtr_combined, exhibit2
WITH terms AS (
    SELECT DISTINCT pol_pk AS term, COLUMNS(lambda name: NOT regexp_matches(name, '^(pol_|yyyyqt|e._|olep|loss|rpt)|_dt$'))::VARCHAR
    FROM exhibit2
), levels AS (
    SELECT attribute, attribute_value, cvg, ifnull(sum(COLUMNS('^(ee|ep|loss|rptxcwop)$')), 0) AS '\1'
    FROM terms UNPIVOT INCLUDE NULLS (attribute_value FOR attribute IN (COLUMNS(* EXCLUDE (term))))
    JOIN accqtr_combined ON term IS NOT DISTINCT FROM pol_pk
    GROUP BY ALL
), book AS (
    SELECT cvg, sum(rptxcwop) / nullif(sum(ee), 0) AS book_frequency, sum(loss) / nullif(sum(ep), 0) AS book_ratio
    FROM accqtr_combined GROUP BY ALL
)
SELECT levels.*, rptxcwop / nullif(ee, 0) AS frequency, loss / nullif(ep, 0) AS loss_ratio,
       frequency / nullif(book_frequency, 0) AS frequency_relativity, loss_ratio / nullif(book_ratio, 0) AS loss_ratio_relativity
FROM levels JOIN book USING (cvg)
