-- uses: accqtr_combined
SELECT *, rptxcwop / nullif(ee, 0) AS frequency, loss / nullif(rptxcwop, 0) AS severity, loss / nullif(ee, 0) AS pure_premium,
       loss / nullif(ep, 0) AS loss_ratio, loss / nullif(olep, 0) AS onlevel_loss_ratio, olep / nullif(ep, 0) AS onlevel_factor
FROM (SELECT yyyyqt, cvg, sum(COLUMNS(* EXCLUDE (pol_pk, yyyyqt, cvg))) FROM accqtr_combined GROUP BY ALL)
