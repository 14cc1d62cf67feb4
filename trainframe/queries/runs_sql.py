"""DuckDB reference SQL for the queries over training logs and stored outputs."""

from __future__ import annotations

_EPOCH_LINES_CTE = """
epoch_lines AS (
    SELECT * FROM epoch_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY log_id DESC) = 1)"""

_BATCH_LINES_CTE = """
batch_lines AS (
    SELECT *, n_rows > 0 AND loss IS NOT NULL AS has_loss,
           phase = 'eval' AND n_rows > 0 AND n_correct IS NOT NULL AS has_accuracy
    FROM batch_logs
    QUALIFY row_number() OVER (
        PARTITION BY run_id, epoch, phase, batch_no ORDER BY log_id DESC) = 1)"""

_HISTORY_CTE = f"""{_BATCH_LINES_CTE},
history AS (
    SELECT run_id, epoch,
           sum(loss::DOUBLE * n_rows) FILTER (has_loss AND phase = 'train')
               / sum(n_rows) FILTER (has_loss AND phase = 'train') AS train_loss,
           sum(loss::DOUBLE * n_rows) FILTER (has_loss AND phase = 'eval')
               / sum(n_rows) FILTER (has_loss AND phase = 'eval') AS eval_loss,
           100 * sum(n_correct) FILTER (has_accuracy)
               / sum(n_rows) FILTER (has_accuracy) AS eval_accuracy
    FROM batch_lines GROUP BY ALL)"""

_CLASS_SCORES_CTE = """
predictions AS (
    SELECT *, list_max(logits)::DOUBLE AS largest,
           CASE WHEN len(logits) > 0
                 AND len(list_filter(logits, lambda z: isfinite(z))) = len(logits)
                THEN list_position(list_transform(logits, lambda z: z = list_max(logits)), true) - 1
           END AS predicted
    FROM (SELECT DISTINCT ON (run_id, epoch, example_id) * FROM class_outputs)),
graded AS (
    SELECT *, CASE WHEN label BETWEEN 0 AND len(logits) - 1 THEN predicted = label END AS correct,
           CASE WHEN correct IS NOT NULL THEN largest - logits[label + 1]
                + ln(list_sum(list_transform(logits, lambda z: exp(z - largest)))) END AS own_loss
    FROM predictions),
class_scores AS (
    SELECT run_id, epoch, split, count(correct) AS n_examples,
           count(*) - count(correct) AS n_skipped, count(*) FILTER (correct) AS n_correct,
           n_correct / nullif(n_examples, 0) AS accuracy,
           100 * n_correct / nullif(n_examples, 0) AS accuracy_percent, avg(own_loss) AS loss
    FROM graded GROUP BY run_id, epoch, split)"""

_VALUE_SCORES_CTE = """
outputs AS (
    SELECT DISTINCT ON (run_id, epoch, example_id) run_id, epoch, example_id, split,
           CASE WHEN isfinite(target) THEN target::DOUBLE END AS target,
           CASE WHEN isfinite(prediction) THEN prediction::DOUBLE END AS prediction,
           CASE WHEN isfinite(target_mean) THEN target_mean END AS mean,
           CASE WHEN isfinite(target_scale) THEN target_scale END AS scale
    FROM value_outputs LEFT JOIN training_runs USING (run_id)),
value_scores AS (
    SELECT run_id, epoch, split, count(prediction - target) AS n_examples,
           count(*) - n_examples AS n_skipped, avg((prediction - target) ** 2) AS scaled_mse,
           scaled_mse * scale ** 2 AS mse
    FROM outputs GROUP BY run_id, epoch, split, scale)"""


def _stops(history_table: str) -> str:
    """Build the `stops` CTE, which applies patience-based early stopping to each run."""
    return f"""
turns AS (
    SELECT run_id, epoch, eval_loss, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS turn
    FROM {history_table}),
walk(run_id, turn, best_epoch, best_loss, stop_epoch, last_epoch) AS (
    SELECT DISTINCT run_id, 0::BIGINT, NULL::INT, NULL::DOUBLE, NULL::INT, NULL::INT FROM turns
    UNION ALL
    SELECT run_id, turn, if(better, epoch, best_epoch), if(better, eval_loss, best_loss),
           CASE WHEN NOT better AND epoch - coalesce(best_epoch, 1) > 15 THEN epoch END, epoch
    FROM (
        SELECT turns.*, best_epoch, best_loss,
               coalesce(eval_loss < coalesce(best_loss, 'inf'::DOUBLE) - 1e-4, false) AS better
        FROM walk JOIN turns ON turns.run_id = walk.run_id AND turns.turn = walk.turn + 1
        WHERE stop_epoch IS NULL)),
stops AS (
    SELECT * EXCLUDE (turn) FROM walk QUALIFY turn = max(turn) OVER (PARTITION BY run_id))"""


def _most_accurate_cte(history_table: str) -> str:
    """Build the `most_accurate` CTE: each run's earliest epoch with the best positive accuracy."""
    return f"""
most_accurate AS (
    SELECT run_id, epoch AS best_accuracy_epoch, eval_accuracy AS best_accuracy FROM {history_table}
    WHERE isfinite(eval_accuracy) AND eval_accuracy > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY eval_accuracy DESC, epoch) = 1)"""


PREDICTED_CLASS = f"WITH {_CLASS_SCORES_CTE} SELECT run_id, epoch, example_id, predicted, correct FROM graded"

ACCURACY_BY_EPOCH = (
    f"WITH {_CLASS_SCORES_CTE} SELECT * EXCLUDE (loss) FROM class_scores"
)

CROSS_ENTROPY_BY_EPOCH = f"""
WITH {_CLASS_SCORES_CTE} SELECT run_id, epoch, split, n_examples, loss FROM class_scores"""

CLASS_PRECISION_RECALL_AUC = f"""
WITH {_CLASS_SCORES_CTE},
cells AS (
    SELECT run_id, epoch, split, class_no::INT AS class_no,
           label = class_no AS is_actual, predicted = class_no AS is_predicted,
           logits[class_no + 1]::DOUBLE - coalesce(
               list_max(list_filter(logits, lambda z, i: i <> class_no + 1)), 0)::DOUBLE AS margin
    FROM (SELECT *, unnest(range(len(logits))) AS class_no FROM graded WHERE correct IS NOT NULL)),
areas AS (
    SELECT run_id, epoch, split, class_no, avg((sign(own.margin - other.margin) + 1) / 2) AS auc
    FROM cells own JOIN cells other USING (run_id, epoch, split, class_no)
    WHERE own.is_actual AND NOT other.is_actual GROUP BY ALL)
SELECT run_id, epoch, split, class_no, count(*) FILTER (is_actual) AS n_actual,
       count(*) FILTER (is_predicted) AS n_predicted,
       count(*) FILTER (is_actual AND is_predicted) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS "precision", n_correct / nullif(n_actual, 0) AS recall,
       2 * n_correct / nullif(n_actual + n_predicted, 0) AS f1, any_value(auc) AS auc
FROM cells LEFT JOIN areas USING (run_id, epoch, split, class_no)
GROUP BY run_id, epoch, split, class_no"""

BEST_EPOCH_TEST_ACCURACY = f"""
WITH {_CLASS_SCORES_CTE},
validation AS (SELECT *, accuracy_percent AS eval_accuracy FROM class_scores WHERE split = 'val'),
{_most_accurate_cte("validation")}
SELECT runs.run_id, best_accuracy_epoch AS best_epoch, best_accuracy AS val_accuracy,
       test.accuracy_percent AS test_accuracy, test.loss AS test_loss
FROM (SELECT DISTINCT run_id FROM class_outputs) runs
LEFT JOIN most_accurate USING (run_id)
LEFT JOIN class_scores test
    ON test.run_id = runs.run_id AND test.epoch = best_accuracy_epoch AND test.split = 'test'"""

PREDICTION_UNSCALE = f"""
WITH {_VALUE_SCORES_CTE}
SELECT run_id, epoch, example_id, split,
       target * scale + mean AS target, prediction * scale + mean AS prediction
FROM outputs"""

MSE_BY_EPOCH = f"WITH {_VALUE_SCORES_CTE} SELECT * FROM value_scores"

BEST_EPOCH_TEST_MSE = f"""
WITH RECURSIVE {_VALUE_SCORES_CTE},
epochs AS (
    SELECT run_id, epoch, max(scaled_mse) FILTER (split = 'val') AS eval_loss,
           max(mse) FILTER (split = 'test') AS test_mse
    FROM value_scores GROUP BY ALL),
{_stops("epochs")}
SELECT stops.run_id, best_epoch, best_loss AS val_loss, stop_epoch, test_mse
FROM stops LEFT JOIN epochs ON epochs.run_id = stops.run_id AND epoch = best_epoch"""

EPOCH_LOSS = f"""
WITH {_BATCH_LINES_CTE}
SELECT run_id, epoch, phase, count(*) FILTER (has_loss) AS n_batches,
       coalesce(sum(n_rows) FILTER (has_loss), 0)::BIGINT AS n_rows,
       sum(loss::DOUBLE * n_rows) FILTER (has_loss) / sum(n_rows) FILTER (has_loss) AS loss
FROM batch_lines GROUP BY run_id, epoch, phase"""

RUNNING_ACCURACY = f"""
WITH {_BATCH_LINES_CTE}
SELECT run_id, epoch, batch_no, (sum(n_rows) OVER so_far)::BIGINT AS n_seen,
       (sum(n_correct) OVER so_far)::BIGINT AS n_correct,
       100 * sum(n_correct) OVER so_far / sum(n_rows) OVER so_far AS accuracy
FROM batch_lines WHERE has_accuracy
WINDOW so_far AS (PARTITION BY run_id, epoch ORDER BY batch_no)"""

BEST_CHECKPOINTS = f"""
WITH {_EPOCH_LINES_CTE}, {_most_accurate_cte("epoch_lines")}
SELECT run_id, epoch, eval_accuracy, greatest(0, max(eval_accuracy) OVER so_far) AS best_so_far,
       eval_accuracy > greatest(0, max(eval_accuracy) OVER earlier) AS saved,
       epoch IS NOT DISTINCT FROM best_accuracy_epoch AS is_best
FROM epoch_lines LEFT JOIN most_accurate USING (run_id) WHERE isfinite(eval_accuracy)
WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch),
       earlier AS (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

EARLY_STOPPING = f"""
WITH RECURSIVE {_EPOCH_LINES_CTE}, {_stops("epoch_lines")}
SELECT * FROM stops WHERE run_id IN (SELECT run_id FROM epoch_lines WHERE eval_loss IS NOT NULL)"""

LEARNING_CURVES = f"""
WITH RECURSIVE {_EPOCH_LINES_CTE}, {_stops("epoch_lines")}
SELECT run_id, epoch, metric, value, epoch IS NOT DISTINCT FROM best_epoch AS is_best
FROM epoch_lines UNPIVOT (value FOR metric IN (train_loss, eval_loss, eval_accuracy))
JOIN stops USING (run_id)"""

RUN_REPORT = f"""
WITH RECURSIVE {_HISTORY_CTE}, {_stops("history")}, {_most_accurate_cte("history")},
kept AS (
    SELECT run_id, network, n_epochs,
           CASE network WHEN 'wine' THEN best_epoch WHEN 'review' THEN best_accuracy_epoch
                ELSE latest END AS epoch
    FROM (SELECT run_id, count(*) AS n_epochs, max(epoch) AS latest FROM history GROUP BY ALL)
    LEFT JOIN training_runs USING (run_id)
    LEFT JOIN stops USING (run_id)
    LEFT JOIN most_accurate USING (run_id))
SELECT run_id, network, n_epochs, kept.epoch AS kept_epoch,
       train_loss, eval_loss, eval_accuracy AS accuracy
FROM kept LEFT JOIN history USING (run_id, epoch)"""

EPOCH_HISTORY = f"WITH {_HISTORY_CTE} SELECT * FROM history"

RUN_STATUS = f"""
WITH RECURSIVE {_EPOCH_LINES_CTE}, {_stops("epoch_lines")}, {_most_accurate_cte("epoch_lines")}
SELECT run_id, n_epochs, best_epoch AS best_loss_epoch, best_loss, stop_epoch,
       best_accuracy_epoch, best_accuracy
FROM (SELECT run_id, count(*) AS n_epochs FROM epoch_lines GROUP BY ALL)
JOIN stops USING (run_id) LEFT JOIN most_accurate USING (run_id)"""
