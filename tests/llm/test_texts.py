"""Tests for the text inference and score calibration helpers."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fitloom.llm import calibration, texts
from tests.llm.support import make_documents
from tests.support import physical_plan


def test_slice_by_size_respects_budget_and_covers_all_items():
    slices = texts.slice_by_size(np.array([3, 0, 2, 9, 1, 4, 1]), budget=5)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


@pytest.mark.parametrize("items", [["skip", "é", "", "abc"], ["skip", ""], ["skip"]])
def test_sliced_text_arrays_round_trip_through_bytes(items):
    assert texts.as_texts(*texts.as_bytes(pa.array(items)[1:])).to_pylist() == items[1:]


def test_with_struct_fields_replaces_columns_and_runs_udf_once_when_filtered(spark):
    length_udf = texts.make_text_udf(
        spark, lambda text: (len(text), text), "size long, seen string"
    )
    invalid_utf8 = F.when(F.col("doc_id") == 2, F.unhex(F.lit("61FF")).cast("string"))
    df = make_documents(spark, ["abc", None, None]).withColumns(
        {
            "text": F.coalesce("text", invalid_utf8),
            "SIZE": F.lit("old"),
            "a.b": F.lit(1),
        }
    )
    result = texts.with_struct_fields(df, length_udf("text")).filter("size > 0")
    assert result.columns == ["doc_id", "text", "a.b", "size", "seen"]
    assert physical_plan(result).count("ArrowEvalPython") == 1
    assert sorted(result.select("size", "seen").collect()) == [(2, "a�"), (3, "abc")]


def test_isotonic_curve_pools_violators_and_avoids_zero_and_one():
    curve = calibration.fit_isotonic_curve(
        np.array([1, 2, 3, 4, 4.0]), np.array([0, 1, 0, 1, 1])
    )
    assert [curve(score) for score in (-9, 1, 2.5, 4, 9)] == pytest.approx(
        [0.25, 0.25, 0.525, 0.8, 0.8]
    )


def test_fit_logistic_recovers_coefficients_from_soft_targets():
    design_matrix = np.column_stack([np.ones(50), np.linspace(-3, 3, 50)])
    targets = calibration.sigmoid(design_matrix @ [0.5, -2.0])
    assert calibration.fit_logistic(
        design_matrix, targets, ridge=1e-9
    ) == pytest.approx([0.5, -2], 1e-3)
