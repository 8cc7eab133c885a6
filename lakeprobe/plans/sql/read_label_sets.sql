-- One true label per hand-labelled lake column.
WITH labelled AS (
  SELECT dataset_name, column_name, labelled_at, manual_labels[1] AS label FROM column_labels WHERE len(manual_labels) > 0
),
latest AS (SELECT dataset_name, column_name, max(labelled_at) AS labelled_at FROM labelled GROUP BY ALL)
SELECT l.dataset_name, l.column_name, min(l.label) AS label
FROM labelled l JOIN latest t USING (dataset_name, column_name, labelled_at)
GROUP BY ALL
