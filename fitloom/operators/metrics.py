"""Model evaluation metrics. Binary labels are 0 and 1, and higher scores indicate class 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.functions.columns import ColumnOrName, column, typed_literal
from fitloom.functions.numeric import indicator


def accuracy(label: ColumnOrName, predicted: ColumnOrName = "predicted") -> Column:
    """Return an aggregate for the fraction of correct predictions. Nulls count as incorrect."""
    return F.avg(indicator(column(label) == column(predicted))).alias("accuracy")


def prediction_error(
    label: ColumnOrName, predicted: ColumnOrName = "predicted"
) -> Column:
    """Return the signed error: the prediction minus the true value."""
    return (column(predicted) - column(label)).alias("error")


def r_squared(label: ColumnOrName, predicted: ColumnOrName = "predicted") -> Column:
    """Return an aggregate for 1 - MSE / variance. Can be negative; null for a constant label."""
    label = column(label)
    unexplained = F.try_divide(
        F.avg((column(predicted) - label) ** 2), F.var_pop(label)
    )
    return F.when(F.min(label) < F.max(label), 1 - unexplained).alias("r2")


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the values of a single-row summary to `df` as constant columns."""
    (row,) = summary.collect()
    return df.withColumns(
        {
            field.name: typed_literal(row[field.name], field.dataType)
            for field in summary.schema
        }
    )


def with_global_aggregates(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Materialize `df` and add global aggregates, such as `accuracy`, to every row."""
    materialized_df = materialize(df)
    return with_summary(materialized_df, materialized_df.agg(*aggregates))


def count_labels_by_score(
    df: DataFrame, label: ColumnOrName, score: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Count `positives` and `negatives` per distinct `score`. Both are 0 for a null score."""
    label = F.when(column(score).isNotNull(), column(label))
    return (
        df.select(*by, label.alias("label"), column(score).alias("score"))
        .groupBy(*by, "score")
        .agg(
            F.count_if(F.col("label") == 1).alias("positives"),
            F.count_if(F.col("label") == 0).alias("negatives"),
        )
    )


def _count_cross_range_pairs(sorted_ranges: Column) -> Column:
    """Count (negative, positive) pairs whose positive is in a higher score range.

    The ranges must be in ascending order.
    """
    zero = F.lit(0.0)
    return F.aggregate(
        sorted_ranges,
        F.struct(zero.alias("pairs"), zero.alias("negatives")),
        lambda acc, current: F.struct(
            (acc.pairs + acc.negatives * current.positives).alias("pairs"),
            (acc.negatives + current.negatives).alias("negatives"),
        ),
        lambda acc: acc.pairs,
    )


def classification_metrics(
    df: DataFrame,
    label: ColumnOrName,
    score: ColumnOrName = "probability",
    threshold: float = 0.5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute accuracy at a threshold and the exact ROC AUC, overall or per `by` group.

    Returns `n`, `n_correct`, `accuracy`, `positives`, `negatives` and `auc`. The AUC is the
    fraction of (positive, negative) pairs ranked correctly, with ties counting half, or null if
    a class is absent. Pairs are counted without being materialized, first within score ranges
    and then across them, so a group of any size is distributed over tasks.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    cumulative_window = (
        Window.partitionBy(*by, "_range")
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranges = (
        count_labels_by_score(df, label, score, by)
        .repartitionByRange(*by, "score")
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            "pairs",
            positives * (F.sum(negatives).over(cumulative_window) - negatives / 2),
        )
        .withColumn(
            "correct",
            F.when(F.col("score") > threshold, positives).otherwise(negatives),
        )
        .groupBy(*by, "_range")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "pairs", "correct")
            )
        )
    )
    sorted_ranges = F.sort_array(
        F.collect_list(F.struct("_range", "positives", "negatives"))
    )
    totals = ranges.groupBy(*by).agg(
        (F.sum("pairs") + _count_cross_range_pairs(sorted_ranges)).alias("pairs"),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("positives", "negatives", "correct")
        ),
    )
    return totals.select(
        *by,
        (positives + negatives).alias("n"),
        F.col("correct").alias("n_correct"),
        F.try_divide("correct", positives + negatives).alias("accuracy"),
        positives,
        negatives,
        F.try_divide("pairs", positives.cast("double") * negatives).alias("auc"),
    )


def roc_auc(
    df: DataFrame,
    label: ColumnOrName,
    score: ColumnOrName = "probability",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `positives`, `negatives` and the exact ROC `auc`, overall or per `by` group."""
    metrics = classification_metrics(df, label, score, by=by)
    return metrics.select(*by, "positives", "negatives", "auc")


def hard_prediction_auc(
    true_positives: Column, positives: Column, true_negatives: Column, negatives: Column
) -> Column:
    """Return the ROC AUC of hard predictions, (TPR + TNR) / 2, or null if a class is absent."""
    return (
        F.try_divide(true_positives, positives)
        + F.try_divide(true_negatives, negatives)
    ) / 2


def multiclass_auc(
    df: DataFrame, label: str, predicted: str = "predicted"
) -> DataFrame:
    """Compute one-vs-rest ROC AUCs of hard predictions, as rows of `scope`, `support` and `auc`.

    Returns one row per class in the labels and one for each of the 'macro', 'weighted' and
    'micro' averages. A prediction outside those classes is not attributed to any of them.
    """
    confusion = df.filter(column(label).isNotNull()).groupBy(label, predicted).count()
    count = F.col("count")
    is_correct = column(label).eqNullSafe(column(predicted))
    stacked_counts = F.stack(
        F.lit(2),
        *(column(label), count, F.when(is_correct, count), F.lit(None)),
        *(column(predicted), F.lit(None), F.lit(None), F.when(~is_correct, count)),
    )
    count_cols = ("support", "hits", "false_alarms")
    class_counts = materialize(
        confusion.select(stacked_counts.alias("class", *count_cols))
        .groupBy("class")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
        .filter(F.col("support") > 0)
    )
    n_classes, n = class_counts.agg(
        F.count("*"), F.coalesce(F.sum("support"), F.lit(0))
    ).first()
    support, true_positives, false_positives = map(F.col, count_cols)
    per_class = class_counts.withColumn(
        "auc",
        hard_prediction_auc(
            true_positives, support, n - support - false_positives, n - support
        ),
    )
    total_negatives = F.lit(n * (n_classes - 1))
    averages = per_class.agg(
        F.avg("auc").alias("macro"),
        F.try_divide(F.sum(F.col("auc") * support), F.lit(n)).alias("weighted"),
        hard_prediction_auc(
            F.sum(true_positives),
            F.lit(n),
            total_negatives - F.sum(false_positives),
            total_negatives,
        ).alias("micro"),
    ).unpivot([], None, "scope", "auc")
    class_metrics = per_class.select(
        F.col("class").cast("string").alias("scope"), support, "auc"
    )
    return class_metrics.unionByName(
        averages.withColumn("support", F.lit(n).cast("long"))
    )
