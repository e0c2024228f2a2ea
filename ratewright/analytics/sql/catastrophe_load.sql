-- uses: claim_features, catastrophe_days
WITH storms AS (
    SELECT year(loss_dt) AS loss_year, count(DISTINCT event_start) FILTER (year(event_start) = year(loss_dt)) AS events,
           ifnull(sum(inc_loss) FILTER (is_catastrophe), 0) AS catastrophe_loss
    FROM catastrophe_days GROUP BY 1
), totals AS (
    SELECT year(loss_dt) AS loss_year, sum(inc_loss) AS loss
    FROM claim_features WHERE cvg = 'COMP' AND loss_dt BETWEEN DATE '2019-01-01' AND DATE '2025-06-30' GROUP BY 1
), years AS (
    SELECT storms.*, ifnull(loss, 0) - catastrophe_loss AS ordinary_loss FROM storms LEFT JOIN totals USING (loss_year)
), loaded AS (
    SELECT *, (SELECT 1 + sum(catastrophe_loss) / nullif(sum(ordinary_loss), 0) FROM years) AS load_factor FROM years
)
SELECT *, ordinary_loss * load_factor AS smoothed_loss FROM loaded
