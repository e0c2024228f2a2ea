-- uses: sized_features
SELECT accident_year, cvg, loss_limit, count(*) AS features, count(*) FILTER (inc_loss > loss_limit) AS features_over,
       sum(least(inc_loss, loss_limit)) AS capped_loss, sum(greatest(inc_loss - loss_limit, 0)) AS excess_loss,
       capped_loss / sum(least(inc_loss, 25000)) AS limit_factor
FROM (SELECT *, unnest([10000, 25000, 50000, 100000, 250000, 500000]) AS loss_limit FROM sized_features)
GROUP BY 1, 2, 3
