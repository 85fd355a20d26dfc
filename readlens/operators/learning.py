"""Learned views of reader behaviour: who is about to lapse, and what each reader may open next.

Both learn from the cleaned open history of all exports, and training data, fitting
and scoring stay distributed.

* Lapse: a reader-month panel (one row per reader and month from the reader's
  first open to the export's last month) with recent-activity features; the
  label says whether the following month had no opens. A logistic regression
  is fitted on every month whose next month is known and scores each reader's
  latest month.
* Recommendations: titles ranked per export by how many read them there, smoothed
  with their popularity over all exports; each reader gets the best unread ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readlens.config import DEFAULT, CleanConfig
from readlens.operators.metrics import is_click, is_open
from readlens.operators.rankings import rank_large_groups
from readlens.plans.storage import ensure_checkpoint_dir, stored

LAPSE_FEATURES = (
    "opens_m0",
    "opens_m1",
    "opens_m2",
    "active_last3",
    "tenure_months",
    "active_months",
    "clicks_m0",
    "titles_m0",
)


def reader_month_panel(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """One row per (export, reader name, month) from the reader's first open to the export's last month.

    Features look back from the month; ``lapsed`` says whether the next month
    had no opens and is null for the export's last month (not yet known).
    """
    activity = clean.groupBy("export_id", "contact_name", "month").agg(
        F.count(F.when(is_open(cfg), 1)).cast("double").alias("opens"),
        F.count(F.when(is_click(cfg), 1)).cast("double").alias("clicks"),
        F.count_distinct(F.when(is_open(cfg), F.col("report_title"))).cast("double").alias("titles"),
    )
    last_month = clean.groupBy("export_id").agg(F.max("month").alias("last_month"))
    first_open = (
        activity.where(F.col("opens") > 0)
        .groupBy("export_id", "contact_name")
        .agg(F.min("month").alias("first_month"))
        .join(last_month, "export_id")
    )
    calendar = first_open.select(
        "export_id",
        "contact_name",
        "first_month",
        "last_month",
        F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    panel = calendar.join(activity, ["export_id", "contact_name", "month"], "left").fillna(
        0.0, subset=["opens", "clicks", "titles"]
    )
    w = Window.partitionBy("export_id", "contact_name").orderBy("month")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    active = (F.col("opens") > 0).cast("double")
    return panel.select(
        "export_id",
        "contact_name",
        "month",
        "last_month",
        F.col("opens").alias("opens_m0"),
        F.coalesce(F.lag("opens", 1).over(w), F.lit(0.0)).alias("opens_m1"),
        F.coalesce(F.lag("opens", 2).over(w), F.lit(0.0)).alias("opens_m2"),
        F.sum(active).over(w.rowsBetween(-2, 0)).alias("active_last3"),
        F.months_between("month", "first_month").cast("double").alias("tenure_months"),
        F.sum(active).over(upto).alias("active_months"),
        F.col("clicks").alias("clicks_m0"),
        F.col("titles").alias("titles_m0"),
        F.when(F.col("month") < F.col("last_month"), (F.lead("opens", 1).over(w) == 0).cast("double")).alias(
            "lapsed"
        ),
    )


def lapse_model(train: DataFrame):
    """Fit the lapse classifier on labelled panel rows."""
    assembler = VectorAssembler(inputCols=list(LAPSE_FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="lapsed", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(train)


def lapse_probability(model, rows: DataFrame) -> DataFrame:
    """Score panel rows: probability that the next month has no opens."""
    scored = model.transform(rows)
    return scored.withColumn("lapse_probability", vector_to_array("probability")[1])


def reader_lapse_prediction(clean: DataFrame, cfg: CleanConfig = DEFAULT, threshold: float = 0.5) -> DataFrame:
    """For each reader's latest month: probability and prediction of no opens next month."""
    ensure_checkpoint_dir(clean.sparkSession)
    panel = reader_month_panel(clean, cfg).checkpoint()
    model = lapse_model(panel.where(F.col("lapsed").isNotNull()))
    current = panel.where(F.col("month") == F.col("last_month"))
    scored = lapse_probability(model, current)
    return scored.select(
        "export_id",
        "contact_name",
        F.col("month").alias("as_of_month"),
        F.col("opens_m0").cast("bigint").alias("opens_this_month"),
        "lapse_probability",
        (F.col("lapse_probability") >= threshold).alias("predicted_lapse"),
    )


# --- recommendations ------------------------------------------------------------------------------

# How many readers the titles' popularity over all exports counts for, beside an export's own readers.
# Chosen on readers' last but one opens.
PRIOR_READERS = 300.0


def first_ranks(groups: DataFrame, last: Column, k: int) -> DataFrame:
    """Each row of ``groups`` once for every rank from 1 to ``last + k``."""
    return groups.withColumn("rank", F.explode(F.sequence(F.lit(1), (last + k).cast("int"))))


def title_ranking(read: DataFrame, k: int) -> DataFrame:
    """Each export's titles by likely interest: ``export_id, report_title, score, rank``.

    ``read`` holds one row per reader and title. A title's score is its share of reading in
    the export, drawn towards its share in all exports. Besides the titles read there, an
    export gets the ``k`` most popular others: of the first ``k + n`` titles overall, at
    least ``k`` are not among its own ``n``.
    """
    local = read.groupBy("export_id", "report_title").agg(F.count(F.lit(1)).alias("readers"))
    sizes = local.groupBy("export_id").agg(F.sum("readers").alias("size"), F.count(F.lit(1)).alias("n_titles"))
    overall = local.groupBy("report_title").agg(F.sum("readers").alias("everywhere"))
    total = overall.agg(F.sum("everywhere")).first()[0] or 1
    ranked = rank_large_groups(overall.withColumn("_all", F.lit(0)), "_all", [F.desc("everywhere"), F.asc("report_title")])
    popular = first_ranks(sizes, F.col("n_titles"), k).join(ranked.drop("_all"), "rank")
    others = (
        popular.join(local, ["export_id", "report_title"], "left_anti")
        .withColumn("_n", F.row_number().over(Window.partitionBy("export_id").orderBy("rank")))
        .where(F.col("_n") <= k)
        .select("export_id", "report_title", F.lit(0).cast("bigint").alias("readers"), "size", "everywhere")
    )
    own = local.join(sizes.drop("n_titles"), "export_id").join(overall, "report_title")
    expected = F.col("everywhere") / F.lit(total) * PRIOR_READERS
    scored = own.select(*others.columns).unionByName(others).select(
        "export_id", "report_title", ((F.col("readers") + expected) / (F.col("size") + PRIOR_READERS)).alias("score")
    )
    return rank_large_groups(scored, "export_id", [F.desc("score"), F.asc("report_title")])


def report_recommendations(clean: DataFrame, k: int = 5, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """For every reader (export and lower-cased email), the k titles they are likeliest to open next.

    A reader who has read n titles meets the first ``k + n`` of the export's ranking only,
    since at least k of these are new to them; so the work grows with what was read, not
    with readers times titles.
    """
    opened = clean.where(is_open(cfg)).select("export_id", F.lower("contact_email").alias("contact_email"), "report_title")
    read = stored(opened.distinct(), "titles_read")
    reader = ["export_id", "contact_email"]
    readers = read.groupBy(*reader).agg(F.count(F.lit(1)).alias("n_read"))
    met = first_ranks(readers, F.col("n_read"), k).join(title_ranking(read, k), ["export_id", "rank"])
    new = met.join(read, [*reader, "report_title"], "left_anti")
    best = F.row_number().over(Window.partitionBy(*reader).orderBy("rank"))
    return new.withColumn("rank", best).where(F.col("rank") <= k).select(*reader, "rank", "report_title", "score")
