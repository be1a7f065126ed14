-- Precision, recall and false positive rate; 0 when a denominator is 0.
WITH m AS ({{confusion_matrix}})
SELECT coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
  coalesce(fp / nullif(fp + tn, 0), 0.0) AS false_positive_rate
FROM m
