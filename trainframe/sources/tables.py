"""Schemas of the Parquet tables, each stored as a file or directory named `<table>.parquet`.

Streaming reads require an explicit schema, and batch reads use it to skip the schema inference job.
"""

from __future__ import annotations

FLOWER_FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
WINE_FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
WINE_COLUMNS = (*WINE_FEATURES, "quality")


def float_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} float" for name in columns)


SCHEMAS = {
    "flowers": f"flower_id bigint, {float_columns_ddl(FLOWER_FEATURES)}, species string",
    "wines": f"wine_id bigint, {float_columns_ddl(WINE_COLUMNS)}, winery_id bigint, measured_at timestamp",
    "reviews": (
        "review_id bigint, label string, review string, hotel_id bigint, posted_at timestamp"
    ),
    "csv_files": (
        "file_id bigint, dataset string, file_name string, modified_at timestamp, content binary"
    ),
    "lexicon": "word string, freq bigint",
    "saved_vocab": "token string, token_index bigint",
    "saved_tensors": (
        "network string, epoch int, tensor string, shape array<int>, numbers array<float>"
    ),
    "training_runs": (
        "run_id bigint, network string, started_at timestamp, "
        "target_mean double, target_scale double"
    ),
    "epoch_logs": (
        "log_id bigint, run_id bigint, epoch int, "
        "train_loss double, eval_loss double, eval_accuracy double, logged_at timestamp"
    ),
    "batch_logs": (
        "log_id bigint, run_id bigint, epoch int, phase string, batch_no bigint, "
        "n_rows int, loss float, n_correct int, logged_at timestamp"
    ),
    "class_outputs": (
        "run_id bigint, epoch int, example_id bigint, split string, label int, logits array<float>"
    ),
    "value_outputs": (
        "run_id bigint, epoch int, example_id bigint, split string, target float, prediction float"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
