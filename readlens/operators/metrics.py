"""Headline KPIs, channel splits and calendar-month series over cleaned events.

Every aggregate is one ``groupBy(...).agg(...)`` so Spark combines partial
counts map-side before the shuffle. Distinct counts are keyed by
``(group, value)`` in Spark's distinct-aggregate rewrite, so a large export is
spread over many reducers rather than landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readlens.config import DEFAULT, CleanConfig
from readlens.functions.numbers import click_rate, count_if
from readlens.functions.text import is_in
from readlens.plans.storage import stored

KPI_COLUMNS = (
    "export_id",
    "date_min",
    "date_max",
    "total_opens",
    "unique_readers",
    "total_clicks",
    "click_rate",
    "total_downloads",
)


def is_open(cfg: CleanConfig = DEFAULT) -> Column:
    return F.col("event_action") == cfg.open_action


def is_click(cfg: CleanConfig = DEFAULT) -> Column:
    return F.col("event_action") == cfg.click_action


def is_download(cfg: CleanConfig = DEFAULT) -> Column:
    return F.col("event_action") == cfg.download_action


def channel(cfg: CleanConfig = DEFAULT) -> Column:
    """``'email'``, ``'portal'`` or ``'other'`` (null sources included) of a cleaned source."""
    src = F.col("event_source")
    return (
        F.when(src == cfg.email_source, F.lit("email"))
        .when(is_in(src, cfg.portal_sources), F.lit("portal"))
        .otherwise(F.lit("other"))
    )


def is_email(cfg: CleanConfig = DEFAULT) -> Column:
    return F.coalesce(F.col("event_source") == cfg.email_source, F.lit(False))


def is_portal(cfg: CleanConfig = DEFAULT) -> Column:
    return is_in(F.col("event_source"), cfg.portal_sources)


def kpi_aggregates(cfg: CleanConfig = DEFAULT) -> list[Column]:
    """The five headline counts and the reporting period, as aggregate columns."""
    return [
        F.min("event_ts").alias("date_min"),
        F.max("event_ts").alias("date_max"),
        count_if(is_open(cfg)).alias("total_opens"),
        F.count_distinct(F.when(is_open(cfg), F.col("contact_name"))).cast("bigint").alias("unique_readers"),
        count_if(is_click(cfg)).alias("total_clicks"),
        count_if(is_download(cfg)).alias("total_downloads"),
    ]


def finish_kpis(df: DataFrame, *keys: str) -> DataFrame:
    """Zero-fill counts of groups without events and add the click rate; ``keys`` come first."""
    counts = ("total_opens", "unique_readers", "total_clicks", "total_downloads")
    filled = df.fillna(0, subset=list(counts))
    return filled.select(
        *keys,
        "date_min",
        "date_max",
        "total_opens",
        "unique_readers",
        "total_clicks",
        click_rate(F.col("total_clicks"), F.col("total_opens")).alias("click_rate"),
        "total_downloads",
    )


def kpi_summary(clean: DataFrame, exports: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Headline KPIs per export; ``exports`` lists every export that gets a row.

    Exports with no cleaned rows get zero counts, rate 0.0 and a null period
    (a left join from the export list, since ``groupBy`` yields no row for them).
    """
    agg = clean.groupBy("export_id").agg(*kpi_aggregates(cfg))
    return finish_kpis(exports.select("export_id").join(agg, "export_id", "left"), "export_id")


def channel_activity(clean: DataFrame, exports: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Opens and clicks by email and portal: four rows per export, zeros included."""
    agg = clean.groupBy("export_id").agg(
        count_if(is_open(cfg) & is_email(cfg)).alias("oe"),
        count_if(is_open(cfg) & is_portal(cfg)).alias("op"),
        count_if(is_click(cfg) & is_email(cfg)).alias("ce"),
        count_if(is_click(cfg) & is_portal(cfg)).alias("cp"),
    )
    full = exports.select("export_id").join(agg, "export_id", "left").fillna(0, subset=["oe", "op", "ce", "cp"])
    cells = F.array(
        F.struct(F.lit("opens").alias("action"), F.lit("email").alias("channel"), F.col("oe").alias("n")),
        F.struct(F.lit("opens").alias("action"), F.lit("portal").alias("channel"), F.col("op").alias("n")),
        F.struct(F.lit("clicks").alias("action"), F.lit("email").alias("channel"), F.col("ce").alias("n")),
        F.struct(F.lit("clicks").alias("action"), F.lit("portal").alias("channel"), F.col("cp").alias("n")),
    )
    return full.select("export_id", F.inline(cells))


def channel_counts(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Wide per-export channel counts: email/portal opens and clicks."""
    return clean.groupBy("export_id").agg(
        count_if(is_open(cfg) & is_email(cfg)).alias("email_opens"),
        count_if(is_open(cfg) & is_portal(cfg)).alias("portal_opens"),
        count_if(is_click(cfg) & is_email(cfg)).alias("email_clicks"),
        count_if(is_click(cfg) & is_portal(cfg)).alias("portal_clicks"),
    )


def monthly_kpis(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Opens, clicks, downloads, openers and click rate per export and month."""
    agg = clean.groupBy("export_id", "month").agg(
        count_if(is_open(cfg)).alias("opens"),
        count_if(is_click(cfg)).alias("clicks"),
        count_if(is_download(cfg)).alias("downloads"),
        F.count_distinct(F.when(is_open(cfg), F.col("contact_name"))).cast("bigint").alias("unique_readers"),
    )
    return agg.withColumn("click_rate", click_rate(F.col("clicks"), F.col("opens")))


def channel_monthly_opens(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Opens per export, month and channel (email, portal, other)."""
    return (
        clean.where(is_open(cfg))
        .groupBy("export_id", "month", channel(cfg).alias("channel"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("opens"))
    )


def hourly_open_pattern(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Opens by ISO weekday (1 = Monday) and hour of the wall-clock event time."""
    weekday = (F.weekday("event_ts") + 1).cast("int")
    return (
        clean.where(is_open(cfg))
        .groupBy("export_id", weekday.alias("weekday"), F.hour("event_ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("opens"))
    )


def report_click_through(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Opens, clicks and click rate per export and report title."""
    agg = (
        clean.where(is_open(cfg) | is_click(cfg))
        .groupBy("export_id", "report_title")
        .agg(count_if(is_open(cfg)).alias("opens"), count_if(is_click(cfg)).alias("clicks"))
    )
    return agg.withColumn("click_rate", click_rate(F.col("clicks"), F.col("opens")))


def reader_activity_profile(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """First and last seen, opens, clicks, downloads and active months per reader email."""
    return clean.groupBy("export_id", "contact_email").agg(
        F.min_by("contact_name", "row_no").alias("contact_name"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        count_if(is_open(cfg)).alias("opens"),
        count_if(is_click(cfg)).alias("clicks"),
        count_if(is_download(cfg)).alias("downloads"),
        F.count_distinct("month").cast("bigint").alias("active_months"),
    )


def monthly_opens_change(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of opens, empty months inside each export's range as 0.

    The calendar is generated per export with ``sequence`` between its first and
    last month (bounded by the export's own span), then left-joined to the counts.
    """
    span = monthly.groupBy("export_id").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = span.select(
        "export_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    filled = calendar.join(monthly.select("export_id", "month", "opens"), ["export_id", "month"], "left").fillna(
        0, subset=["opens"]
    )
    w = Window.partitionBy("export_id").orderBy("month")
    prev = F.lag("opens").over(w)
    out = filled.withColumn("prev_opens", prev)
    change = F.col("opens") - F.col("prev_opens")
    pct = F.when(F.col("prev_opens") != 0, change.cast("double") / F.col("prev_opens").cast("double") * 100.0)
    return out.select(
        "export_id",
        "month",
        F.col("opens").cast("bigint").alias("opens"),
        F.col("prev_opens").cast("bigint").alias("prev_opens"),
        change.cast("bigint").alias("change"),
        pct.alias("pct_change"),
    )


def kpi_totals(clean: DataFrame, accounts: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Opens, clicks, downloads and readers by account, product line and month, with all subtotals.

    Events are first counted per reader, so that the eight groupings are taken over few rows.
    """
    dimensions = ["account", "leaf_product", "month"]
    reader = F.when(is_open(cfg), F.col("contact_name")).alias("reader")
    per_reader = (
        clean.join(accounts.select("export_id", "account"), "export_id")
        .groupBy(*dimensions, reader)
        .agg(count_if(is_open(cfg)).alias("opens"), count_if(is_click(cfg)).alias("clicks"), count_if(is_download(cfg)).alias("downloads"))
    )
    split = [(F.grouping(d) == 0).alias(f"by_{name}") for d, name in zip(dimensions, ("account", "product", "month"), strict=True)]
    totals = per_reader.cube(*dimensions).agg(
        *split,
        *[F.sum(c).alias(c) for c in ("opens", "clicks", "downloads")],
        F.count_distinct("reader").alias("unique_readers"),
    )
    columns = ["by_account", "by_product", "by_month", *dimensions, "opens", "clicks", "downloads", "unique_readers"]
    return totals.select(*columns, click_rate(F.col("clicks"), F.col("opens")).alias("click_rate"))


def unusual_months(change: DataFrame, least_months: int = 6, least_exports: int = 5, limit: float = 3.0) -> DataFrame:
    """Months whose opens leave an export's usual level by more than the season explains.

    ``change`` is :func:`monthly_opens_change`; each export's first and last month are incomplete and
    left out. What is expected is the export's median, times the season: the median over all
    exports of how that month compares with their own medians.
    """
    export = Window.partitionBy("export_id")
    full = (
        change.select("export_id", "month", "opens", F.min("month").over(export).alias("_lo"), F.max("month").over(export).alias("_hi"))
        .where((F.col("month") > F.col("_lo")) & (F.col("month") < F.col("_hi")))
        .select("export_id", "month", "opens", F.count(F.lit(1)).over(export).alias("_n"))
        .where(F.col("_n") >= least_months)
    )
    level = full.groupBy("export_id").agg(F.median("opens").alias("usual"))
    months = stored(full.join(level, "export_id").select("export_id", "month", "opens", "usual"), "unusual_months")
    ratio = F.col("opens") / F.col("usual")
    season = months.where("usual > 0").groupBy("month").agg(F.median(ratio).alias("_median"), F.count(F.lit(1)).alias("_exports"))
    season = season.select("month", F.when(F.col("_exports") >= least_exports, F.col("_median")).otherwise(F.lit(1.0)).alias("season"))
    expected = F.col("usual") * F.coalesce("season", F.lit(1.0))
    placed = months.join(season, "month", "left").select("export_id", "month", "opens", expected.alias("expected"))
    off = placed.groupBy("export_id").agg(F.median(F.abs(F.col("opens") - F.col("expected"))).alias("_off"))
    spread = F.greatest(F.lit(1.0), F.sqrt("expected"), 1.4826 * F.col("_off"))
    judged = placed.join(off, "export_id").withColumn("deviation", (F.col("opens") - F.col("expected")) / spread)
    return judged.select("export_id", "month", "opens", "expected", "deviation", (F.abs("deviation") > limit).alias("unusual"))
