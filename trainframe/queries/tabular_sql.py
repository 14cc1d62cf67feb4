"""DuckDB SQL defining the expected results of the flower, wine and embedding queries."""

from __future__ import annotations

from trainframe.sources.tables import FLOWER_FEATURES, WINE_COLUMNS, WINE_FEATURES

_FLOWER_VECTOR = f"[{', '.join(FLOWER_FEATURES)}]"
_WINE_VECTOR = f"[{', '.join(WINE_FEATURES)}]"
_SPECIES_ARRAY = "['brevanta', 'olumira', 'tessavel']"

_SCALER_AGGREGATES = """
count(x) AS n, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale"""

_WINE_VALUES_CTE = f"""
wine_values AS (
    SELECT *, CASE WHEN isfinite(raw) THEN raw::DOUBLE END AS x
    FROM (
        SELECT wine_id, winery_id,
               coalesce(measured_at < TIMESTAMPTZ '2025-10-01 00:00:00+00', false) AS is_train,
               unnest(range({len(WINE_COLUMNS)})) AS position,
               unnest({list(WINE_COLUMNS)}) AS column_name,
               unnest([{", ".join(WINE_COLUMNS)}]) AS raw
        FROM wines)),
scaler AS (
    SELECT column_name, {_SCALER_AGGREGATES}
    FROM (SELECT unnest({list(WINE_COLUMNS)}) AS column_name)
    LEFT JOIN (SELECT * FROM wine_values WHERE is_train) USING (column_name)
    GROUP BY column_name)"""


def _dense_outputs_cte(network: str, table: str, key_col: str, vector_expr: str) -> str:
    """Build CTEs where `scored` holds each checkpoint's `outputs` for rows with finite features."""
    names = [
        f"dense{layer}_{param}" for layer in (1, 2, 3) for param in ("weight", "bias")
    ]
    names += [
        f"{prefix}_{stat}"
        for prefix in ("input", "target")
        for stat in ("mean", "scale")
    ]
    tensor_exprs = [
        f"any_value(numbers::DOUBLE[]) FILTER (tensor = '{n}') AS {n}" for n in names
    ]

    def dense_sql(layer: int, x: str) -> str:
        weights = f"dense{layer}_weight[(unit - 1) * len({x}) + 1 : unit * len({x})]"
        unit_lambda = f"lambda bias, unit: bias + list_dot_product({weights}, {x})"
        return f"list_transform(dense{layer}_bias, {unit_lambda})"

    return f"""
checkpoints AS (
    SELECT epoch, {", ".join(tensor_exprs)} FROM saved_tensors WHERE network = '{network}' GROUP BY ALL),
inputs AS (
    SELECT *, list_transform({vector_expr}, lambda x, i: (x - input_mean[i]) / input_scale[i]) AS h0
    FROM {table}, checkpoints
    WHERE len(list_filter({vector_expr}, lambda x: isfinite(x))) = len(input_mean)),
first_layer AS (
    SELECT *, list_transform({dense_sql(1, "h0")}, lambda z: greatest(z, 0)) AS h1 FROM inputs),
second_layer AS (
    SELECT *, list_transform({dense_sql(2, "h1")}, lambda z: greatest(z, 0)) AS h2 FROM first_layer),
scored AS (SELECT *, {dense_sql(3, "h2")} AS outputs FROM second_layer),
latest AS (
    SELECT {key_col}, outputs, target_mean, target_scale FROM scored
    WHERE epoch = (SELECT max(epoch) FROM checkpoints))"""


_FLOWER_OUTPUTS_CTE = _dense_outputs_cte(
    "flower", "flowers", "flower_id", _FLOWER_VECTOR
)
_WINE_OUTPUTS_CTE = _dense_outputs_cte("wine", "wines", "wine_id", _WINE_VECTOR)

FLOWER_FEATURE_VECTORS = (
    f"SELECT flower_id, {_FLOWER_VECTOR} AS features, species FROM flowers"
)

FLOWER_ORDERED_BATCHES = """
SELECT flower_id, number // 16 AS batch_no, (number % 16)::INT AS batch_pos,
       (count(*) OVER (PARTITION BY number // 16))::INT AS batch_rows
FROM (SELECT flower_id, row_number() OVER (ORDER BY flower_id) - 1 AS number FROM flowers)"""

SPECIES_LABEL_ENCODE = """
SELECT flower_id, species,
       CASE WHEN species IS NOT NULL THEN dense_rank() OVER (ORDER BY species) - 1 END AS label,
       count(DISTINCT species) OVER () AS n_classes
FROM flowers"""

FLOWER_CLASSIFIER_SCORE = f"""
WITH {_FLOWER_OUTPUTS_CTE}
SELECT flower_id, outputs[1] AS logit_0, outputs[2] AS logit_1, outputs[3] AS logit_2,
       {_SPECIES_ARRAY}[list_position(outputs, list_max(outputs))] AS predicted_species
FROM flowers LEFT JOIN latest USING (flower_id)"""

FLOWER_CHECKPOINT_EVALUATION = f"""
WITH {_FLOWER_OUTPUTS_CTE},
examples AS (
    SELECT epoch, outputs, list_max(outputs) AS largest, list_position({_SPECIES_ARRAY}, species) AS own
    FROM scored WHERE species IN {_SPECIES_ARRAY}),
scores AS (
    SELECT epoch, count(own) AS n_examples,
           count(*) FILTER (list_position(outputs, largest) = own) AS n_correct,
           n_correct / nullif(n_examples, 0) AS accuracy,
           avg(largest - outputs[own]
               + ln(list_sum(list_transform(outputs, lambda z: exp(z - largest))))) AS loss
    FROM checkpoints LEFT JOIN examples USING (epoch) GROUP BY epoch)
SELECT *, n_correct > 0 AND row_number() OVER (ORDER BY n_correct DESC, epoch) = 1 AS is_best
FROM scores"""

WINE_FEATURE_VECTORS = f"""
SELECT wine_id, {_WINE_VECTOR} AS features, len(features)::INT AS n_features, quality AS target
FROM wines"""

WINE_SCALER_FIT = f"WITH {_WINE_VALUES_CTE} SELECT * FROM scaler"

WINE_STANDARDIZE = f"""
WITH {_WINE_VALUES_CTE}
SELECT wine_id, is_train,
       list((x - mean) / scale ORDER BY position) FILTER (column_name <> 'quality') AS features,
       max((x - mean) / scale) FILTER (column_name = 'quality') AS target
FROM wine_values JOIN scaler USING (column_name) GROUP BY wine_id, is_train"""

WINERY_SCALERS = f"""
WITH {_WINE_VALUES_CTE}
SELECT winery_id, column_name, {_SCALER_AGGREGATES} FROM wine_values GROUP BY winery_id, column_name"""

WINE_REGRESSOR_SCORE = f"""
WITH {_WINE_OUTPUTS_CTE}
SELECT wine_id, CASE WHEN isfinite(quality) THEN quality END AS quality,
       outputs[1] * target_scale[1] + target_mean[1] AS prediction
FROM wines LEFT JOIN latest USING (wine_id)"""

WINE_CHECKPOINT_EVALUATION = f"""
WITH {_WINE_OUTPUTS_CTE},
errors AS (
    SELECT epoch, (outputs[1] * target_scale[1] + target_mean[1] - quality) ** 2 AS error
    FROM scored WHERE isfinite(quality))
SELECT epoch, count(error) AS n_examples, avg(error) AS mse,
       mse / any_value(target_scale[1]) ** 2 AS scaled_mse,
       n_examples > 0 AND row_number() OVER (ORDER BY avg(error), epoch) = 1 AS is_best
FROM checkpoints LEFT JOIN errors USING (epoch) GROUP BY epoch"""

EMBEDDING_STANDARDIZE = f"""
WITH elements AS (
    SELECT vec_id, position, CASE WHEN isfinite(raw) THEN raw::DOUBLE END AS x
    FROM (SELECT vec_id, generate_subscripts(embedding, 1) AS position, unnest(embedding) AS raw
          FROM embeddings)),
scaler AS (SELECT position, {_SCALER_AGGREGATES} FROM elements GROUP BY position),
vectors AS (
    SELECT vec_id, list((x - mean) / scale ORDER BY position) AS scaled
    FROM elements JOIN scaler USING (position) GROUP BY vec_id)
SELECT vec_id, label, CASE WHEN embedding IS NOT NULL THEN coalesce(scaled, []) END AS features
FROM embeddings LEFT JOIN vectors USING (vec_id)"""
