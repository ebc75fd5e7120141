-- Backtested races per sensitivity value and their share.
-- needs: master_table, asof_history, asof_features, predict_podium, confusion_metrics, backtest
SELECT sensi, count(*) AS races, count(*) / sum(count(*)) OVER () AS share
FROM backtest GROUP BY sensi
