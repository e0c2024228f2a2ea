-- uses: accqtr_combined, term_attributes
WITH exposed AS (
    SELECT cvg, yyyyqt // 100 AS accident_year, ee, rptxcwop, classes.* EXCLUDE (pol_pk)
    FROM accqtr_combined
    LEFT JOIN (
        SELECT pol_pk, COLUMNS(lambda name: name NOT LIKE 'pol\_%' ESCAPE '\' AND name NOT LIKE '%\_dt' ESCAPE '\')::VARCHAR
        FROM term_attributes
    ) classes USING (pol_pk)
    WHERE ee > 0
), classes AS (
    SELECT attribute, class, cvg, accident_year, sum(ee)::DOUBLE AS exposure, sum(rptxcwop) AS claims,
           exposure / sum(sum(ee)) OVER (PARTITION BY attribute, cvg, accident_year) AS share
    FROM exposed UNPIVOT INCLUDE NULLS (class FOR attribute IN (COLUMNS(* EXCLUDE (cvg, accident_year, ee, rptxcwop))))
    GROUP BY attribute, class, cvg, accident_year
), paired AS (
    SELECT coalesce(now.attribute, was.attribute) AS attribute, coalesce(now.cvg, was.cvg) AS cvg,
           coalesce(now.accident_year, was.accident_year + 1) AS accident_year,
           sum(was.claims) / sum(was.exposure) AS prior_frequency, sum(now.claims) / sum(now.exposure) AS frequency,
           sum(
               (coalesce(now.share, 0) - coalesce(was.share, 0))
               * list_avg([now.claims / now.exposure, was.claims / was.exposure])
           ) AS mix_effect
    FROM classes now
    FULL JOIN classes was ON now.attribute = was.attribute AND now.cvg = was.cvg
        AND now.class IS NOT DISTINCT FROM was.class AND now.accident_year = was.accident_year + 1
    GROUP BY 1, 2, 3
)
SELECT *, frequency - prior_frequency - mix_effect AS experience_effect FROM paired WHERE experience_effect IS NOT NULL
