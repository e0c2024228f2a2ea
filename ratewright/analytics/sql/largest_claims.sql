-- uses: sized_features
SELECT *, rank() OVER (PARTITION BY accident_year, cvg ORDER BY inc_loss DESC) AS loss_rank,
       inc_loss / sum(inc_loss) OVER (PARTITION BY accident_year, cvg) AS loss_share
FROM sized_features QUALIFY loss_rank <= 20
