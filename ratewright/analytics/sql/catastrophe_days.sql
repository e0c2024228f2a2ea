-- uses: claim_features
WITH comprehensive AS (
    SELECT loss_dt AS happened, inc_loss AS loss FROM claim_features WHERE cvg = 'COMP'
), days AS (
    SELECT loss_dt,
           (SELECT count(*) FROM comprehensive WHERE happened = loss_dt) AS features,
           (SELECT ifnull(sum(loss), 0) FROM comprehensive WHERE happened = loss_dt) AS inc_loss,
           (SELECT count(*) FROM comprehensive WHERE happened BETWEEN loss_dt - 90 AND loss_dt - 1) AS prior_features
    FROM (SELECT unnest(generate_series(DATE '2019-04-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS loss_dt)
), flagged AS (
    SELECT *, features >= 3 AND 18 * features > prior_features AS is_catastrophe FROM days
), runs AS (
    SELECT *, count(*) FILTER (NOT is_catastrophe) OVER (ORDER BY loss_dt) AS run FROM flagged
)
SELECT * EXCLUDE (run), if(is_catastrophe, min(loss_dt) OVER (PARTITION BY run, is_catastrophe), NULL) AS event_start FROM runs
