-- uses: loss_triangle
WITH links AS (
    SELECT cvg, a.dev_lag, if(sum(a.incurred) > 0 AND sum(b.incurred) > 0, sum(b.incurred) / sum(a.incurred), 1) AS link
    FROM loss_triangle a JOIN loss_triangle b USING (cvg, yyyyqt) WHERE b.dev_lag = a.dev_lag + 1 GROUP BY ALL
), latest AS (
    SELECT cvg, yyyyqt, max(dev_lag) AS latest_lag, arg_max(incurred, dev_lag) AS incurred FROM loss_triangle GROUP BY ALL
)
SELECT *, incurred * to_ultimate AS ultimate_loss
FROM (
    SELECT *, (SELECT ifnull(product(link), 1) FROM links WHERE links.cvg = latest.cvg AND dev_lag >= latest_lag) AS to_ultimate
    FROM latest
)
