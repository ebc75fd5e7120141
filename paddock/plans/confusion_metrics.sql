-- Confusion counts and classification statistics per target race.
-- needs: master_table, asof_history, asof_features, predict_podium
WITH c AS (
    SELECT raceId,
           count(*) FILTER (WHERE pred_podium = 0 AND nr_podium = 0) AS tn,
           count(*) FILTER (WHERE pred_podium = 0 AND nr_podium = 1) AS fn,
           count(*) FILTER (WHERE pred_podium = 1 AND nr_podium = 0) AS fp,
           count(*) FILTER (WHERE pred_podium = 1 AND nr_podium = 1) AS tp
    FROM predict_podium GROUP BY raceId
), r AS (
    SELECT *, tn + fn + fp + tp AS n,
           (tp + tn) / nullif(tn + fn + fp + tp, 0) AS accuracy,
           ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / nullif((tn + fn + fp + tp) * (tn + fn + fp + tp), 0) AS pe,
           tp / nullif(tp + fn, 0) AS sensitivity,
           tn / nullif(tn + fp, 0) AS specificity
    FROM c
)
SELECT raceId, tn, fn, fp, tp, accuracy, greatest(tp + fn, tn + fp) / nullif(n, 0) AS no_info,
       (accuracy - pe) / nullif(1 - pe, 0) AS kappa, sensitivity, specificity,
       tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
       (tp + fn) / nullif(n, 0) AS prevalence, tp / nullif(n, 0) AS detection_rate,
       (tp + fp) / nullif(n, 0) AS detection_prevalence,
       (sensitivity + specificity) / 2 AS balanced_accuracy
FROM r
