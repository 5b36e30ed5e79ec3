"""Exact evaluation of scores and predictions against a binary label, at any table size and without binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions.exact import (
    RoundingMode,
    zero_if_null,
    round_ratio,
    round_double,
)
from procurelens.operators.ordering import with_running_sums

METRIC_DIGITS = 4


def share(numerator: Column, denominator: Column) -> Column:
    """Return the rounded ratio of two counts, or 0 where it is undefined."""
    return zero_if_null(
        round_ratio(numerator, denominator, METRIC_DIGITS, RoundingMode.EVEN)
    )


def positive_class_metrics() -> dict[str, Column]:
    """Build precision, recall and F1 expressions from the columns `tp`, `fp` and `fn`."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision": share(tp, tp + fp),
        "recall": share(tp, tp + fn),
        "f1": share(2 * tp, 2 * tp + fp + fn),
    }


def counts_by_threshold(
    df: DataFrame, scores: Sequence[str], label: str = "is_late"
) -> DataFrame:
    """Count labels per score column and distinct score value, as the input to all curves and ranking metrics.

    `hits` and `misses` count the positives and negatives at the threshold `cut`, `tp` and `fp` those at or above it,
    and `positives` and `negatives` all those with a non-null score. Tied scores are aggregated before sorting.
    """
    entries = [
        F.struct(F.lit(score).alias("score_name"), F.col(score).alias("cut"))
        for score in scores
    ]
    counts = (
        df.select(label, F.inline(F.array(*entries)))
        .where(F.col("cut").isNotNull())
        .groupBy("score_name", "cut")
        .agg(
            F.count_if(F.col(label) == 1).alias("hits"),
            F.count_if(F.col(label) == 0).alias("misses"),
        )
    )
    return with_running_sums(
        counts, [F.desc("cut")], ["hits", "misses"], group=["score_name"]
    ).withColumnsRenamed(
        {
            "running_hits": "tp",
            "running_misses": "fp",
            "total_hits": "positives",
            "total_misses": "negatives",
        }
    )


def roc_curve(counts: DataFrame) -> DataFrame:
    """Compute true and false positive rates from `counts_by_threshold`; a rate is null if its class is empty."""
    return counts.select(
        "score_name",
        "cut",
        "tp",
        "fp",
        F.try_divide("tp", "positives").alias("true_positive_rate"),
        F.try_divide("fp", "negatives").alias("false_positive_rate"),
    )


def precision_recall_curve(counts: DataFrame) -> DataFrame:
    """Compute precision and recall at every threshold from `counts_by_threshold`."""
    predicted_positives = F.col("tp") + F.col("fp")
    return counts.select(
        "score_name",
        "cut",
        predicted_positives.alias("flagged"),
        F.try_divide("tp", predicted_positives).alias("precision"),
        F.try_divide("tp", "positives").alias("recall"),
    )


def ranking_metrics(counts: DataFrame, scores: Sequence[str]) -> DataFrame:
    """Compute class sizes, ROC AUC and average precision per score from `counts_by_threshold`; null where undefined.

    ROC AUC is the fraction of correctly ranked positive-negative pairs, with ties counting half. The pairs are
    counted from the running sums, never materialized. Average precision is a step sum, not a trapezoidal area.
    """

    def build_metrics(score: str) -> Column:
        pos_count, neg_count = (
            F.when(F.col("score_name") == score, F.col(name))
            for name in ("hits", "misses")
        )
        positives = zero_if_null(F.sum(pos_count))
        negatives = zero_if_null(F.sum(neg_count))
        twice_concordant = F.sum(
            pos_count.cast("decimal(14,0)")
            * (2 * (F.col("negatives") - F.col("fp")) + neg_count)
        )
        pairs = positives.cast("decimal(14,0)") * negatives
        precision_sum = F.sum(pos_count * F.try_divide("tp", F.col("tp") + F.col("fp")))
        return F.struct(
            F.lit(score).alias("score_name"),
            positives.alias("positives"),
            negatives.alias("negatives"),
            round_ratio(
                twice_concordant, 2 * pairs, METRIC_DIGITS, RoundingMode.EVEN
            ).alias("roc_auc"),
            round_double(
                F.try_divide(precision_sum, positives), METRIC_DIGITS, RoundingMode.EVEN
            ).alias("average_precision"),
        )

    return counts.agg(
        F.array(*[build_metrics(score) for score in scores]).alias("scores")
    ).select(F.inline("scores"))


def confusion_matrix(
    df: DataFrame, prediction: str = "predicted_late", label: str = "is_late"
) -> DataFrame:
    """Return a single row with the `tp`, `fp`, `fn` and `tn` counts."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return df.agg(
        *[
            F.count_if(
                (F.col(label) == actual) & (F.col(prediction) == predicted)
            ).alias(name)
            for name, (actual, predicted) in cells.items()
        ]
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Report per-class, macro and weighted precision, recall and F1, plus accuracy. Undefined ratios are 0."""
    tp, fp, fn, tn = (F.col(cell) for cell in ("tp", "fp", "fn", "tn"))
    on_time, late = tn + fp, tp + fn

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        denominators = (
            true_pos + false_pos,
            true_pos + false_neg,
            true_pos + (false_pos + false_neg) / 2,
        )
        return [
            zero_if_null(F.try_divide(true_pos, denominator))
            for denominator in denominators
        ]

    def build_row(
        name: str,
        predicted_on_time: Column,
        predicted_late: Column,
        metrics: Sequence[Column],
    ) -> Column:
        return F.struct(
            F.lit(name).alias("class_name"),
            (predicted_on_time + predicted_late).alias("support"),
            predicted_on_time.alias("predicted_on_time"),
            predicted_late.alias("predicted_late"),
            *[
                round_double(value, METRIC_DIGITS, RoundingMode.EVEN).alias(metric)
                for metric, value in zip(
                    ("precision", "recall", "f1"), metrics, strict=True
                )
            ],
        )

    on_time_metrics = compute_class_metrics(tn, fn, fp)
    late_metrics = compute_class_metrics(tp, fp, fn)
    metric_pairs = list(zip(on_time_metrics, late_metrics, strict=True))
    weighted = [
        zero_if_null(F.try_divide(neg * on_time + pos * late, on_time + late))
        for neg, pos in metric_pairs
    ]
    rows = F.array(
        build_row("on_time", tn, fp, on_time_metrics),
        build_row("late", fn, tp, late_metrics),
        build_row(
            "macro_avg",
            tn + fn,
            fp + tp,
            [(neg + pos) / 2 for neg, pos in metric_pairs],
        ),
        build_row("weighted_avg", tn + fn, fp + tp, weighted),
    )
    return confusion.select(
        F.inline(rows), share(tp + tn, on_time + late).alias("accuracy")
    )
