"""Plain SQL (DuckDB dialect) statements of what the stored-model jobs return.

The trees are walked with a recursive query over the node table and the
posts' unpivoted feature values; leaves are summed in tree order.
"""

from __future__ import annotations

from postlens.operators.features import NUMERIC
from postlens.plans.features_sql import FEATURES_CTE

_NUM_LONG = " UNION ALL ".join(
    f"SELECT feed, rec_no, '{n}' AS feature, CAST({n} AS DOUBLE) AS value FROM feats" for n in NUMERIC
)

SCORED_CTE = "WITH RECURSIVE" + FEATURES_CTE.strip()[len("WITH"):] + f"""
, flong AS ({_NUM_LONG}),
nodes AS (
  SELECT DISTINCT model, tree_id, node_id, feature, threshold, left_child, right_child, leaf_value
  FROM model_trees
),
roots AS (SELECT DISTINCT model, tree_id FROM nodes),
walk AS (
  SELECT f.feed, f.rec_no, r.model, r.tree_id, 0 AS node_id
  FROM (SELECT feed, rec_no FROM feats) f CROSS JOIN roots r
  UNION ALL
  SELECT w.feed, w.rec_no, w.model, w.tree_id,
    CASE WHEN l.value <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN nodes n ON n.model = w.model AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN flong l ON l.feed = w.feed AND l.rec_no = w.rec_no AND l.feature = n.feature
  WHERE n.feature IS NOT NULL
),
leaves AS (
  SELECT w.feed, w.rec_no, w.model, w.tree_id, n.leaf_value
  FROM walk w JOIN nodes n ON n.model = w.model AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL
),
margins AS (
  SELECT feed, rec_no, model, list_sum(list(leaf_value ORDER BY tree_id)) AS margin
  FROM leaves GROUP BY feed, rec_no, model
),
scored AS (
  SELECT m.feed, m.rec_no, m.model, f.engagement_class, f.platform, m.margin,
    1 / (1 + exp(-m.margin)) AS p_high, CASE WHEN m.margin > 0 THEN 1 ELSE 0 END AS prediction
  FROM margins m JOIN feats f USING (feed, rec_no)
),
counts AS (
  SELECT model,
    count(*) FILTER (WHERE engagement_class = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE engagement_class = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE engagement_class = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE engagement_class = 0 AND prediction = 0) AS tn,
    count(*) AS n
  FROM scored GROUP BY model
),
bm AS (
  SELECT model, tp, fp, fn, tn,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
    (tp + tn) / n::DOUBLE AS accuracy
  FROM counts
),
per_score AS (
  SELECT model, margin, count(*) FILTER (WHERE engagement_class = 1) AS pos,
    count(*) FILTER (WHERE engagement_class = 0) AS neg
  FROM scored GROUP BY model, margin
),
auc AS (
  SELECT model,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
    sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg
  FROM (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY margin
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM per_score
  ) GROUP BY model
)
"""

SCORE_POSTS_SQL = SCORED_CTE + (
    "SELECT feed, rec_no, model, engagement_class, margin, p_high, prediction FROM scored"
)

BINARY_METRICS_SQL = SCORED_CTE + "SELECT * FROM bm"

ROC_AUC_SQL = SCORED_CTE + "SELECT * FROM auc"

CONFUSION_MATRIX_SQL = SCORED_CTE + """
SELECT model, 0 AS actual, 0 AS predicted, tn::BIGINT AS n FROM counts
UNION ALL SELECT model, 0, 1, fp::BIGINT FROM counts
UNION ALL SELECT model, 1, 0, fn::BIGINT FROM counts
UNION ALL SELECT model, 1, 1, tp::BIGINT FROM counts
"""

CLASSIFICATION_REPORT_SQL = SCORED_CTE + """
, pr AS (
  SELECT model, n,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn)::DOUBLE END AS p0,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp)::DOUBLE END AS r0,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END AS p1,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END AS r1,
    tn + fp AS s0, tp + fn AS s1, (tp + tn) / n::DOUBLE AS acc
  FROM counts
),
prf AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
    CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM pr
)
SELECT model, '0' AS entry, p0 AS precision, r0 AS recall, f0 AS f1_score, s0::BIGINT AS support FROM prf
UNION ALL SELECT model, '1', p1, r1, f1, s1::BIGINT FROM prf
UNION ALL SELECT model, 'accuracy', NULL, NULL, acc, n::BIGINT FROM prf
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM prf
UNION ALL SELECT model, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
  (f0 * s0 + f1 * s1) / n, n::BIGINT FROM prf
"""

F1_BY_PLATFORM_SQL = SCORED_CTE + """
SELECT model, platform, count(*)::BIGINT AS n,
  CASE WHEN 2 * count(*) FILTER (WHERE engagement_class = 1 AND prediction = 1)
            + count(*) FILTER (WHERE engagement_class <> prediction) = 0 THEN 0.0
       ELSE 2.0 * count(*) FILTER (WHERE engagement_class = 1 AND prediction = 1)
            / (2 * count(*) FILTER (WHERE engagement_class = 1 AND prediction = 1)
               + count(*) FILTER (WHERE engagement_class <> prediction)) END AS f1
FROM scored GROUP BY model, platform HAVING count(*) > 10
"""

SELECT_BEST_MODEL_SQL = SCORED_CTE + """
SELECT model, f1 FROM bm
ORDER BY f1 DESC, CASE model WHEN 'full' THEN 0 WHEN 'no_views' THEN 1 ELSE 2 END, model LIMIT 1
"""

COMPARE_FIXED_MODELS_SQL = SCORED_CTE + """
, both_m AS (SELECT bm.model, bm.f1, bm.accuracy, auc.auc FROM bm JOIN auc USING (model)),
ref AS (SELECT f1 AS f1_ref, auc AS auc_ref FROM both_m WHERE model = 'full'),
best AS (
  SELECT model FROM both_m
  ORDER BY f1 DESC, CASE model WHEN 'full' THEN 0 WHEN 'no_views' THEN 1 ELSE 2 END, model LIMIT 1
)
SELECT b.model, b.f1, b.accuracy, b.auc, b.f1 - r.f1_ref AS f1_change, b.auc - r.auc_ref AS auc_change,
  b.model IN (SELECT model FROM best) AS is_best
FROM both_m b LEFT JOIN ref r ON TRUE
"""

ROC_CURVE_SQL = SCORED_CTE + """
, desc_pts AS (
  SELECT model, margin AS threshold,
    row_number() OVER (PARTITION BY model ORDER BY margin DESC) AS i,
    sum(pos) OVER (PARTITION BY model ORDER BY margin DESC ROWS UNBOUNDED PRECEDING) AS tp,
    sum(neg) OVER (PARTITION BY model ORDER BY margin DESC ROWS UNBOUNDED PRECEDING) AS fp,
    count(*) OVER (PARTITION BY model) AS m,
    sum(pos) OVER (PARTITION BY model) AS n_pos, sum(neg) OVER (PARTITION BY model) AS n_neg
  FROM per_score
),
nb AS (
  SELECT *, lag(tp) OVER w AS tp_prev, lead(tp) OVER w AS tp_next,
    lag(fp) OVER w AS fp_prev, lead(fp) OVER w AS fp_next
  FROM desc_pts WINDOW w AS (PARTITION BY model ORDER BY i)
),
kept AS (
  SELECT model, threshold, i, tp, fp, n_pos, n_neg FROM nb
  WHERE i = 1 OR i = m OR tp_next - 2 * tp + tp_prev <> 0 OR fp_next - 2 * fp + fp_prev <> 0
  UNION ALL
  SELECT model, NULL, 0, 0, 0, sum(pos), sum(neg) FROM per_score GROUP BY model
)
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY i) - 1 AS INTEGER) AS point,
  threshold, CASE WHEN n_neg > 0 THEN fp / n_neg::DOUBLE END AS fpr,
  CASE WHEN n_pos > 0 THEN tp / n_pos::DOUBLE END AS tpr
FROM kept
"""

STORED_MODELS_SQL = {
    "score_posts": SCORE_POSTS_SQL,
    "binary_metrics": BINARY_METRICS_SQL,
    "roc_auc": ROC_AUC_SQL,
    "roc_curve": ROC_CURVE_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "f1_by_platform": F1_BY_PLATFORM_SQL,
    "select_best_model": SELECT_BEST_MODEL_SQL,
    "compare_fixed_models": COMPARE_FIXED_MODELS_SQL,
}
