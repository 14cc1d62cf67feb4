"""Tests for batch inference with saved models on synthetic, unlabelled files."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests import plain
from tests.helpers import to_csv_text, assert_same_rows, read_table_rows
from trainframe.cli import main
from trainframe.queries.sentiment import checkpoint_store_restore
from trainframe.sources.tables import WINE_FEATURES


@pytest.fixture(scope="module")
def saved_models(spark, small_dir, tmp_path_factory) -> str:
    models_dir = str(tmp_path_factory.mktemp("models"))
    checkpoint_store_restore(spark, small_dir, models_dir)
    return models_dir


def latest(folder, network):
    return [*plain.load_checkpoints(folder, network).values()][-1]


def test_trained_classifier_predicts_species_of_unseen_flowers(spark, tmp_path, output):
    train_rows = [
        (*[1 + n % 2 * 5 + n / 500] * 4, ["low", "tall"][n % 2]) for n in range(100)
    ]
    (tmp_path / "known.csv").write_text(to_csv_text(train_rows))
    (tmp_path / "new.csv").write_text("6,6,6,6\n1,1,1,1\n1,?,1,1\n")
    main(
        [
            "flower-classification",
            f"{tmp_path}/known.csv",
            f"{tmp_path}/run",
            "--epochs",
            "5",
        ]
    )
    main(["flower-predict", f"{tmp_path}/new.csv", f"{tmp_path}/run/model", output])
    result_df = spark.read.parquet(f"{output}/result").select(
        "record_no", "predicted_species"
    )
    assert_same_rows(result_df, [(1, "tall"), (2, "low"), (3, None)])


def test_wine_features_are_resolved_by_column_name(
    spark, small_dir, saved_models, tmp_path, output
):
    values = [n / 2 for n in range(11)]
    records = [("cask", *WINE_FEATURES[::-1]), ("a", *values[::-1]), ("b", 1)]
    (tmp_path / "1.csv").write_text(to_csv_text(records, delimiter=";"))
    (tmp_path / "2.csv").write_text(
        to_csv_text([WINE_FEATURES[:-1], values[:-1]], delimiter=";")
    )
    main(["wine-predict", f"{tmp_path}/*.csv", saved_models, output])
    expected_rating = plain.dense_outputs(latest(small_dir, "wine"), [values]).item()
    result_df = spark.read.parquet(f"{output}/result").select("record_no", "prediction")
    assert_same_rows(result_df, [(1, expected_rating), (2, None)])
    assert (
        spark.read.parquet(f"{output}/rejected").first().reason == "no_alcohol_column"
    )


def test_review_logits_match_reference_implementation(
    spark, small_dir, saved_models, tmp_path, output
):
    texts = ["房间很好 nice,\n很好", "", "太差"]
    (tmp_path / "new.csv").write_bytes(
        to_csv_text([("id", "评论"), *enumerate(texts)]).encode("gbk")
    )
    lexicon_args = ["--lexicon", f"{small_dir}/lexicon.parquet"]
    main(["review-predict", f"{tmp_path}/new.csv", saved_models, output, *lexicon_args])
    vocab = {
        row["token"]: row["token_index"]
        for row in read_table_rows(small_dir, "saved_vocab")
    }
    sequences = [
        plain.encode_sequence(plain.segmenter(small_dir)(text), vocab) for text in texts
    ]
    expected_logits = plain.conv_logits(latest(small_dir, "review"), sequences).tolist()
    result_df = spark.read.parquet(f"{output}/result").select("record_no", "logits")
    assert_same_rows(result_df, enumerate(expected_logits, 1))


def test_missing_model_fails_before_reading_input(spark, tmp_path, output):
    with pytest.raises(LookupError, match="no checkpoint"):
        main(["wine-predict", f"{tmp_path}/new.csv", f"{tmp_path}/none", output])
    assert not Path(output).exists()
