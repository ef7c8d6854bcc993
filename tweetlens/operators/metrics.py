"""Evaluation operators: confusion counts, precision/recall/F1, threshold sweeps,
curve points and curve areas.

Every operator takes optional ``group_cols`` so one pass evaluates several models
(for example after ``unpivot`` of a wide prediction table). Class 1 is the positive
class; a label counts as positive only when it equals 1. Ratios with a zero
denominator are null, never NaN.

Threshold sweeps work on per-score counts. The running totals over scores (highest
first) are computed inside narrow score buckets (width 2^-20), in parallel, then
shifted by the totals of the higher buckets. A bucket holds only the distinct scores
that fall into it, so even a model whose scores crowd into one small range does not
put a large share of the rows into one task; the bucket totals form a table with at
most one row per occupied bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlens.operators.sizing import broadcast_if_small

_ONE_ROW = "__all"
# Score buckets per unit of score for the running totals of a sweep.
BUCKET_SCALE = 1 << 20


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _groups(df: DataFrame, group_cols) -> tuple[DataFrame, list[str]]:
    cols = list(group_cols)
    if cols:
        return df, cols
    return df.withColumn(_ONE_ROW, F.lit(0)), [_ONE_ROW]


def _ungroup(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.drop(_ONE_ROW) if cols == [_ONE_ROW] else df


def confusion_expressions(p: Column, label: Column) -> list[Column]:
    """tp, fp, fn, tn counts; rows with a null prediction or label count nowhere."""
    return [
        F.count_if((p == 1) & (label == 1)).alias("tp"),
        F.count_if((p == 1) & (label != 1)).alias("fp"),
        F.count_if((p != 1) & (p != label)).alias("fn"),
        F.count_if((p == label) & (p != 1)).alias("tn"),
    ]


def confusion_counts(df: DataFrame, pred_col: str, label_col: str, group_cols=()) -> DataFrame:
    """One row (per group) of tp, fp, fn, tn; an empty input gives zeros."""
    cols = list(group_cols)
    exprs = confusion_expressions(F.col(pred_col), F.col(label_col))
    if not cols:
        return df.agg(*exprs)
    return df.groupBy(*cols).agg(*exprs)


def with_precision_recall_f1(counts: DataFrame) -> DataFrame:
    """Add precision, recall and f1 to a table of tp, fp, fn counts."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "*",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def precision_recall_f1(df: DataFrame, pred_col: str, label_col: str, group_cols=()) -> DataFrame:
    """Precision, recall and F1 of ``pred_col`` against ``label_col`` (per group)."""
    counts = confusion_counts(df, pred_col, label_col, group_cols)
    return with_precision_recall_f1(counts).select(*group_cols, "precision", "recall", "f1")


def with_all_names(counts: DataFrame, column: str, names: list[str]) -> DataFrame:
    """``counts`` with a row of zeros for each of ``names`` that ``column`` lacks."""
    every = counts.sparkSession.createDataFrame([(n,) for n in names], f"{column} string")
    return every.join(counts, column, "left").na.fill(0)


def agreement(df: DataFrame, pairs) -> DataFrame:
    """For each (name, left column, right column): rows where both are set, and how many agree."""
    stacked = None
    for name, left, right in pairs:
        part = df.select(
            F.lit(name).alias("pair"),
            F.col(left).isNotNull() & F.col(right).isNotNull(),
            (F.col(left) == F.col(right)),
        ).toDF("pair", "both", "same")
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("pair").agg(
        F.count_if("both").alias("rows"), F.count_if(F.col("same")).alias("agree"))
    return (
        with_all_names(counts, "pair", [name for name, _, _ in pairs])
        .withColumn("agree_rate", ratio(F.col("agree"), F.col("rows")))
    )


def score_counts(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                 group_cols=()) -> DataFrame:
    """Cumulative counts per distinct score, highest score first.

    Columns: group columns, ``threshold``, ``pos`` and ``neg`` (rows at exactly that
    score), ``tp`` and ``fp`` (rows at or above it), ``P`` and ``N`` (group totals).
    """
    df, g = _groups(scored.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull()),
                    group_cols)
    per_score = (
        df.groupBy(*g, F.col(score_col).cast("double").alias("threshold"))
        .agg(
            F.count_if(F.col(label_col) == 1).alias("pos"),
            F.count_if(F.col(label_col) != 1).alias("neg"),
        )
        .withColumn("bucket", F.floor(F.col("threshold") * BUCKET_SCALE))
    )
    in_bucket = Window.partitionBy(*g, "bucket").orderBy(F.desc("threshold")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = (
        per_score.withColumn("tp_in", F.sum("pos").over(in_bucket))
        .withColumn("fp_in", F.sum("neg").over(in_bucket))
    )
    totals = per_score.groupBy(*g, "bucket").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    higher = Window.partitionBy(*g).orderBy(F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = totals.select(
        *g, "bucket",
        F.coalesce(F.sum("bp").over(higher), F.lit(0)).alias("tp_off"),
        F.coalesce(F.sum("bn").over(higher), F.lit(0)).alias("fp_off"),
        F.sum("bp").over(whole).alias("P"),
        F.sum("bn").over(whole).alias("N"),
    )
    out = running.join(broadcast_if_small(offsets), [*g, "bucket"]).select(
        *g, "threshold", "pos", "neg",
        (F.col("tp_in") + F.col("tp_off")).alias("tp"),
        (F.col("fp_in") + F.col("fp_off")).alias("fp"),
        "P", "N",
    )
    return _ungroup(out, g)


def f1_by_threshold(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                    group_cols=()) -> DataFrame:
    """F1 at each distinct score, counting scores at or above it as positive."""
    c = score_counts(scored, score_col, label_col, group_cols)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("P") - F.col("tp")
    return c.select(*group_cols, "threshold", ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def bucket_thresholds(sweep: DataFrame, group_cols=()) -> DataFrame:
    """Mean F1 per threshold rounded (half to even) to hundredths; bucket 0.0 and below dropped."""
    bucket = F.rint(F.col("threshold") * 100) / 100
    return (
        sweep.groupBy(*group_cols, bucket.alias("bucket"))
        .agg(F.avg("f1").alias("f1"))
        .where(F.col("bucket") > 0.0)
        .select(*group_cols, F.col("bucket").alias("threshold"), "f1")
    )


def best_threshold(buckets: DataFrame, group_cols=()) -> DataFrame:
    """The bucket with the highest F1 (smallest threshold among ties), per group."""
    df, g = _groups(buckets, group_cols)
    w = Window.partitionBy(*g).orderBy(F.desc("f1"), F.asc("threshold"))
    best = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    return _ungroup(best, g).select(*group_cols, "threshold", "f1")


def threshold_sweep(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                    group_cols=()) -> DataFrame:
    """Sweep, bucket and pick the best threshold in one plan: threshold and mean F1."""
    sweep = f1_by_threshold(scored, score_col, label_col, group_cols)
    return best_threshold(bucket_thresholds(sweep, group_cols), group_cols)


def roc_curve_points(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                     group_cols=()) -> DataFrame:
    """False and true positive rates at each distinct score threshold."""
    c = score_counts(scored, score_col, label_col, group_cols)
    return c.select(*group_cols, "threshold",
                    ratio(F.col("fp"), F.col("N")).alias("fpr"),
                    ratio(F.col("tp"), F.col("P")).alias("tpr"))


def pr_curve_points(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                    group_cols=()) -> DataFrame:
    """Precision and recall at each distinct score threshold."""
    c = score_counts(scored, score_col, label_col, group_cols)
    return c.select(*group_cols, "threshold",
                    ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    ratio(F.col("tp"), F.col("P")).alias("recall"))


def area_under_roc(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                   group_cols=()) -> DataFrame:
    """Trapezoidal area under the ROC curve; null without positives or negatives.

    Each distinct score adds the trapezoid from the point above it: width neg/N,
    heights (tp - pos)/P and tp/P. The closing point (1, 1) adds no area.
    """
    c = score_counts(scored, score_col, label_col, group_cols)
    part = F.col("neg") * (2 * F.col("tp") - F.col("pos"))
    df, g = _groups(c, group_cols)
    out = df.groupBy(*g).agg(
        F.sum(part).alias("s"), F.first("P").alias("P"), F.first("N").alias("N"))
    out = out.select(*g, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                F.col("s") / (2.0 * F.col("P") * F.col("N"))).alias("auc"))
    return _with_empty_row(_ungroup(out, g), group_cols, "auc", scored)


def area_under_pr(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                  group_cols=()) -> DataFrame:
    """Trapezoidal area under the precision-recall curve; null without positives.

    The curve starts at recall 0 with the first point's precision; each distinct
    score adds width pos/P between the precision above it and its own.
    """
    c = score_counts(scored, score_col, label_col, group_cols)
    tp, fp = F.col("tp"), F.col("fp")
    before_tp, before_fp = tp - F.col("pos"), fp - F.col("neg")
    prec = tp / (tp + fp)
    prev = F.when(before_tp + before_fp > 0, before_tp / (before_tp + before_fp)).otherwise(prec)
    part = F.col("pos") * (prec + prev) / 2.0
    df, g = _groups(c, group_cols)
    out = df.groupBy(*g).agg(F.sum(part).alias("s"), F.first("P").alias("P"))
    out = out.select(*g, F.when(F.col("P") > 0, F.col("s") / F.col("P")).alias("auc_pr"))
    return _with_empty_row(_ungroup(out, g), group_cols, "auc_pr", scored)


def _with_empty_row(result: DataFrame, group_cols, metric: str, scored: DataFrame) -> DataFrame:
    """Ungrouped areas always return one row: a null area when nothing was scored."""
    if group_cols:
        return result
    empty = scored.sparkSession.createDataFrame([(None,)], f"{metric} double")
    return result.unionByName(empty).agg(F.max(metric).alias(metric))


def evaluate_at_threshold(scored: DataFrame, thresholds: DataFrame, score_col: str = "score",
                          label_col: str = "label", inclusive: bool = False,
                          group_cols=()) -> DataFrame:
    """Predict score > threshold (>= when inclusive) and report counts and metrics.

    ``thresholds`` holds one row per group with a ``threshold`` column; groups
    without a threshold give no row. Grouped, the thresholds are a lookup of one
    row per group, joined on the group columns (broadcast after a size check);
    ungrouped, the single threshold is read as a scalar.
    """
    cols = list(group_cols)
    s = F.col(score_col)
    if cols:
        joined = scored.join(broadcast_if_small(thresholds.select(*cols, "threshold")), cols)
        t = F.col("threshold")
    else:
        row = thresholds.select("threshold").first()
        if row is None:
            return scored.sparkSession.createDataFrame(
                [], "threshold double, tp bigint, fp bigint, fn bigint, tn bigint, "
                    "precision double, recall double, f1 double")
        t = F.lit(row["threshold"]).cast("double")
        joined = scored.withColumn("threshold", t)
    pred = F.when(s >= t if inclusive else s > t, 1).otherwise(0)
    counts = joined.groupBy(*cols, "threshold").agg(*confusion_expressions(pred, F.col(label_col)))
    return with_precision_recall_f1(counts).select(
        *cols, "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def evaluate_holdout(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                     inclusive: bool = False, group_cols=()) -> DataFrame:
    """Choose the best threshold on the scored rows, then evaluate predictions above it."""
    best = threshold_sweep(scored, score_col, label_col, group_cols)
    return evaluate_at_threshold(scored, best, score_col, label_col, inclusive, group_cols)
