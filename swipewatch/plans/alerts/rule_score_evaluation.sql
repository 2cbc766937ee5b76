-- Confusion counts, AUC and weighted F1 of both rule sets against the fraud label.
WITH scores AS (
    SELECT is_flagged_fraud IS TRUE AS is_positive,
        CASE WHEN amount > 1000 THEN 0.7 WHEN location = 'FOREIGN' THEN 0.6 ELSE 0.1 END AS amount_location,
        0.1 + if(amount > 1000, 0.3, 0)
            + if(round(amount / nullif(avg(amount) OVER (PARTITION BY user_id), 0), 12) > 5, 0.4, 0) AS amount_ratio
    FROM transactions_by_user
), tally AS (
    SELECT scorer, score, count(*) FILTER (is_positive) AS positives, count(*) FILTER (NOT is_positive) AS negatives
    FROM scores UNPIVOT (score FOR scorer IN (amount_location, amount_ratio))
    GROUP BY scorer, score
), ordered_pairs AS (
    SELECT scorer,
        sum(fraud.positives * genuine.negatives * (1 + sign(fraud.score - genuine.score)) / 2)
            / nullif(sum(fraud.positives * genuine.negatives), 0) AS auc
    FROM tally AS fraud JOIN tally AS genuine USING (scorer)
    GROUP BY scorer
), confusion AS (
    SELECT scorer,
        sum(if(score > 0.5, positives, 0))::BIGINT AS tp, sum(if(score > 0.5, negatives, 0))::BIGINT AS fp,
        sum(if(score > 0.5, 0, positives))::BIGINT AS fn, sum(if(score > 0.5, 0, negatives))::BIGINT AS tn
    FROM tally
    GROUP BY scorer
)
SELECT scorer, tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives, auc,
    (if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) * (tp + fn) + if(tn = 0, 0, 2 * tn / (2 * tn + fp + fn)) * (tn + fp))
        / (tp + fp + fn + tn) AS f1
FROM confusion JOIN ordered_pairs USING (scorer)
