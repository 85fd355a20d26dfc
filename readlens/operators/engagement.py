"""Reader engagement over time: cohorts, funnels, reach and recency.

Per-reader facts (first month, first open of a title) are computed with a
``groupBy`` on the reader key and joined back on that same key, so each step
shuffles by a fine-grained key rather than by export.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readlens.config import DEFAULT, CleanConfig
from readlens.functions.dates import floor_seconds, micros_between
from readlens.functions.numbers import click_rate, count_if
from readlens.functions.text import scrub, ws_trim
from readlens.operators.metrics import is_click, is_download, is_open
from readlens.operators.rankings import rank_large_groups
from readlens.plans.storage import stored

MAX_PATH = 10_000  # titles in a reading path, more than any reader opens


def opens_of(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    return clean.where(is_open(cfg))


def new_vs_returning_readers(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Openers per export and month, split into first-time and returning readers."""
    reader_months = opens_of(clean, cfg).select("export_id", "contact_name", "month").distinct()
    first = reader_months.groupBy("export_id", "contact_name").agg(F.min("month").alias("first_month"))
    joined = reader_months.join(first, ["export_id", "contact_name"])
    return joined.groupBy("export_id", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("readers"),
        count_if(F.col("month") == F.col("first_month")).alias("new_readers"),
        count_if(F.col("month") != F.col("first_month")).alias("returning_readers"),
    )


def reader_cohort_retention(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Per export and first-open month: how many of that cohort open k months later."""
    reader_months = opens_of(clean, cfg).select("export_id", "contact_name", "month").distinct()
    first = reader_months.groupBy("export_id", "contact_name").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (
        reader_months.join(first, ["export_id", "contact_name"])
        .groupBy("export_id", "cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_readers"))
    )
    sizes = first.groupBy("export_id", "cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    return active.join(sizes, ["export_id", "cohort_month"]).select(
        "export_id", "cohort_month", "months_since", "active_readers", "cohort_size"
    )


def dormant_readers(clean: DataFrame, kpis: DataFrame, days: int = 90, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Readers whose last open lies more than ``days`` before the export's period end."""
    last = opens_of(clean, cfg).groupBy("export_id", "contact_name").agg(F.max("event_ts").alias("last_open"))
    idle = F.datediff(F.to_date("date_max"), F.to_date("last_open")).cast("int")
    return (
        last.join(kpis.select("export_id", "date_max"), "export_id")
        .withColumn("days_idle", idle)
        .where(F.col("days_idle") > days)
        .select("export_id", "contact_name", "last_open", "days_idle")
    )


def first_open_per_title(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    return (
        opens_of(clean, cfg)
        .groupBy("export_id", "contact_email", "report_title")
        .agg(F.min("event_ts").alias("first_open"))
    )


def time_to_click(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Seconds from a reader's first open of a title to their first click on it after that."""
    first = first_open_per_title(clean, cfg)
    clicks = clean.where(is_click(cfg)).select("export_id", "contact_email", "report_title", "event_ts")
    key = ["export_id", "contact_email", "report_title"]
    out = (
        clicks.join(first, key)
        .where(F.col("event_ts") >= F.col("first_open"))
        .groupBy(*key, "first_open")
        .agg(F.min("event_ts").alias("first_click"))
    )
    return out.select(*key, "first_open", "first_click", floor_seconds(micros_between("first_open", "first_click")).alias("seconds"))


def report_funnel(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Openers, clickers and downloaders of each title (clicks and downloads after the first open).

    A reader has clicked after the first open if the last click isn't before it, so one pass tells.
    """

    def at(action: Column) -> Column:
        return F.when(action, F.col("event_ts"))

    per_reader = (
        clean.groupBy("export_id", "contact_email", "report_title")
        .agg(
            F.min(at(is_open(cfg))).alias("first_open"),
            F.max(at(is_click(cfg))).alias("last_click"),
            F.max(at(is_download(cfg))).alias("last_download"),
        )
        .where(F.col("first_open").isNotNull())
    )
    clicked = F.coalesce(F.col("last_click") >= F.col("first_open"), F.lit(False))
    downloaded = clicked & F.coalesce(F.col("last_download") >= F.col("first_open"), F.lit(False))
    return per_reader.groupBy("export_id", "report_title").agg(
        F.count(F.lit(1)).cast("bigint").alias("openers"),
        count_if(clicked).alias("clickers"),
        count_if(downloaded).alias("downloaders"),
    )


def report_reach(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Each title across all exports: counts, exports reached, distinct readers and a global rank.

    The global rank is computed over one row per title (not per event).
    """
    agg = clean.groupBy("report_title").agg(
        count_if(is_open(cfg)).alias("opens"),
        count_if(is_click(cfg)).alias("clicks"),
        count_if(is_download(cfg)).alias("downloads"),
        F.count_distinct(F.when(is_open(cfg), F.col("export_id"))).cast("bigint").alias("exports_reached"),
        F.count_distinct(F.when(is_open(cfg), F.col("export_id")), F.when(is_open(cfg), F.col("contact_email")))
        .cast("bigint")
        .alias("distinct_readers"),
    )
    ranked = rank_large_groups(agg.withColumn("_all", F.lit(0)), "_all", [F.desc("opens"), F.asc("report_title")])
    return ranked.drop("_all").withColumn("rank", F.col("rank").cast("bigint"))


def author_list(cell: str) -> Column:
    """The authors named in a cell, parted by ``;``, each once and in order."""
    return F.array_distinct(F.filter(F.transform(F.split(cell, ";"), lambda a: ws_trim(a)), lambda a: a != ""))


def analyst_reach(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Opens credited to each individual author (the authors cell split at ``;``)."""
    opens = opens_of(clean, cfg).where(F.col("authors").isNotNull())
    exploded = opens.select("export_id", "report_title", F.explode(author_list("authors")).alias("author"))
    return exploded.groupBy("author").agg(
        F.count(F.lit(1)).cast("bigint").alias("opens"),
        F.count_distinct("export_id").cast("bigint").alias("exports_reached"),
        F.count_distinct("report_title").cast("bigint").alias("titles"),
    )


def product_monthly_trend(clean: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Opens per product line and month across exports, with the exports that opened it."""
    return (
        opens_of(clean, cfg)
        .where(F.col("leaf_product").isNotNull())
        .groupBy("leaf_product", "month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("opens"),
            F.count_distinct("export_id").cast("bigint").alias("exports"),
        )
    )


def titles_opened(clean: DataFrame, portal: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Every opening of a title by a reader (export and lower-cased email), in an export or on the portal."""
    columns = ["export_id", "contact_email", "report_title", "opened_at"]
    opened = clean.where(is_open(cfg)).withColumn("opened_at", F.col("event_ts")).select(*columns)
    both = opened.unionByName(portal.select(*columns)).select(
        "export_id",
        F.lower(scrub("contact_email", cfg.scrub_tokens)).alias("contact_email"),
        scrub("report_title", cfg.scrub_tokens).alias("report_title"),
        "opened_at",
    )
    return both.where(F.col("contact_email").isNotNull() & F.col("report_title").isNotNull())


def reading_paths(opened: DataFrame, share: float = 0.01, least: int = 10) -> DataFrame:
    """The orders in which many readers first open titles: ``path, readers, next_share``.

    ``opened`` is :func:`titles_opened`. A path is kept if at least ``share`` of all readers and at
    least ``least`` readers follow it. Spark's PrefixSpan grows paths title by title and drops one as
    soon as too few follow it. Titles first opened at one moment have no order.
    """
    reader = ["export_id", "contact_email"]
    first = opened.groupBy(*reader, "report_title").agg(F.min("opened_at").alias("opened_at"))
    moments = first.groupBy(*reader, "opened_at").agg(F.sort_array(F.collect_list("report_title")).alias("titles"))
    listed = F.sort_array(F.collect_list(F.struct("opened_at", "titles")))["titles"].alias("sequence")
    sequences = stored(moments.groupBy(*reader).agg(listed), "reading_paths")
    total = sequences.count()
    needed = max(least, math.ceil(share * total - 1e-9))
    if total < needed:
        return opened.sparkSession.createDataFrame([], "path array<string>, readers bigint, next_share double")
    # Half a reader less, so that rounding a share never asks for one more.
    miner = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=MAX_PATH, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sequences).where(F.forall("sequence", lambda titles: F.size(titles) == 1))
    paths = stored(found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("readers")), "reading_paths")
    start = paths.select(F.col("path").alias("_start"), F.col("readers").alias("_before"))
    size = F.size("path")
    followed = paths.where(size > 1).join(start, F.slice("path", 1, size - 1) == F.col("_start"))
    return followed.select("path", "readers", (F.col("readers") / F.col("_before")).alias("next_share"))


def reading_sessions(clean: DataFrame, minutes: int = 30, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Each reader's events grouped into visits that end when nothing happens for ``minutes``.

    A pause of exactly that time starts a new visit, so Spark's session window gets a microsecond less.
    """
    gap = f"{minutes * 60 - 1}.999999 seconds"
    visits = clean.groupBy("export_id", "contact_email", F.session_window("event_ts", gap).alias("_visit")).agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        count_if(is_open(cfg)).alias("opens"),
        count_if(is_click(cfg)).alias("clicks"),
        count_if(is_download(cfg)).alias("downloads"),
        F.count_distinct("report_title").alias("titles"),
    )
    return visits.drop("_visit")


def scanner_clicks(clean: DataFrame, exports: DataFrame, seconds: int = 60, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Clicks by mail security scanners per export, and the click rate without them.

    Scanners follow every link of a mail as it arrives, so readers of one mail domain seem to click
    on the same report within ``seconds``. Clicks are dealt to hours, and each also stands as a
    witness in the next hour if it lies near the border. Within an hour, sorted by time, the nearest click by
    another reader is found by carrying the end of the last run of clicks by one reader along.
    """
    email = F.lower("contact_email")
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("event_ts"))
    near, hour = seconds * 1_000_000, max(3600, 2 * seconds) * 1_000_000
    clicks = clean.where(is_click(cfg)).select("export_id", email.alias("reader"), "report_title", at.alias("at"))
    timed = clicks.where(F.col("reader").contains("@") & (F.col("at") % 86_400_000_000 != 0))
    timed = timed.withColumn("domain", F.substring_index("reader", "@", -1))
    hours = F.array_distinct(F.array(*[F.floor((F.col("at") + shift) / hour) for shift in (0, -near, near)]))
    placed = timed.withColumn("own", F.floor(F.col("at") / hour)).withColumn("hour", F.explode(hours))
    group = Window.partitionBy("domain", "report_title", "hour")
    found = []
    for order in ([F.asc("at"), F.asc("reader")], [F.desc("at"), F.desc("reader")]):
        w = group.orderBy(*order)
        other = F.when(F.lag("reader").over(w) != F.col("reader"), F.lag("at").over(w))
        found.append((w, other))
    marked = placed.withColumns({f"other_{i}": other for i, (_, other) in enumerate(found)})
    nearest = [F.abs(F.last(f"other_{i}", ignorenulls=True).over(w) - F.col("at")) for i, (w, _) in enumerate(found)]
    scanned = marked.select("export_id", "own", "hour", F.least(*nearest).alias("apart")).where((F.col("own") == F.col("hour")) & (F.col("apart") <= near))
    counted = scanned.groupBy("export_id").agg(F.count(F.lit(1)).alias("scanner_clicks"))
    totals = clean.groupBy("export_id").agg(count_if(is_click(cfg)).alias("total_clicks"), count_if(is_open(cfg)).alias("_opens"))
    full = exports.select("export_id").join(totals, "export_id", "left").join(counted, "export_id", "left").fillna(0)
    return full.select(
        "export_id",
        "total_clicks",
        "scanner_clicks",
        click_rate(F.col("total_clicks"), F.col("_opens")).alias("click_rate"),
        click_rate(F.col("total_clicks") - F.col("scanner_clicks"), F.col("_opens")).alias("reader_click_rate"),
    )


def related_reports(read: DataFrame, k: int = 5) -> DataFrame:
    """For each title, the ``k`` others that most of its readers also opened.

    ``read`` is :func:`titles_opened`; a title opened again counts once. Readers and titles are numbered,
    titles in their order, so the many pairs are met, counted and ranked as numbers. Every two titles of a
    reader meet once, in one order, and the counts then serve both.
    """
    # A reader without an export has no number, and so no pairs.
    number = F.when(F.col("export_id").isNotNull(), F.monotonically_increasing_id()).alias("reader")
    per_reader = read.groupBy("export_id", "contact_email").agg(F.collect_set("report_title").alias("titles"))
    readers = stored(per_reader.select(number, "titles"), "related_reports")
    opened = readers.select("reader", F.explode("titles").alias("report_title"))
    counted = opened.groupBy("report_title").agg(F.count(F.lit(1)).alias("_readers")).orderBy("report_title")
    titles = stored(counted.withColumn("title", F.monotonically_increasing_id()), "related_reports")
    numbered = opened.join(titles, "report_title").select("reader", "title")
    pairs = (
        numbered.join(numbered.withColumnRenamed("title", "related"), "reader")
        .where(F.col("title") < F.col("related"))
        .groupBy("title", "related")
        .agg(F.count(F.lit(1)).alias("shared_readers"))
    )
    ways = F.array(F.struct("title", "related"), F.struct(F.col("related").alias("title"), F.col("title").alias("related")))
    both = pairs.select(F.inline(ways), "shared_readers")
    order = Window.partitionBy("title").orderBy(F.desc("shared_readers"), F.asc("related"))
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = titles.select(F.col("title").alias("related"), F.col("report_title").alias("related_title"))
    return best.join(titles, "title").join(names, "related").select(
        "report_title", "rank", "related_title", "shared_readers", (F.col("shared_readers") / F.col("_readers")).alias("share")
    )
