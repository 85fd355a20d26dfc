"""The clean profile: validate, normalise and deduplicate export rows.

The steps run in this order, and the order decides which step a dropped row
is charged to:

1. ``blank``       all nine text cells null;
2. (scrub)         trim Unicode white space, turn placeholder tokens into null;
3. ``incomplete``  null name, email, title, action or date;
4. (lower-case)    action and source;
5. ``bad_date``    the date text does not parse;
6. ``auth``        login actions and login-host events (a null source stays);
7. ``duplicate``   equal (export, email, action, title, time): lowest row_no wins.

Steps 1-6 are one narrow projection that tags each row with the first step
that removes it (``drop_reason``), so row accounting costs no extra pass.
Step 7 is the only shuffle: a window keyed by the whole dedup key, which keeps
partitions fine-grained even when one export holds a large share of all rows.
Keeping only ``row_number() == 1`` lets Spark insert a ``WindowGroupLimit`` on
both sides of that shuffle, so duplicates are discarded before they move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readlens.config import CRITICAL_COLUMNS, DEFAULT, SCRUBBED_COLUMNS, TEXT_COLUMNS, CleanConfig
from readlens.functions.dates import parse_event_time
from readlens.functions.text import is_in, null_tokens, with_computed, ws_trim
from readlens.sources.headers import ok_exports

# The cells that decide whether a row stays.
JUDGED_COLUMNS = (*CRITICAL_COLUMNS, "event_source")

DEDUP_KEY = ("export_id", "contact_email", "event_action", "report_title", "event_ts")

CLEAN_COLUMNS = (
    "export_id",
    "row_no",
    "contact_name",
    "contact_email",
    "event_source",
    "event_action",
    "event_ts",
    "report_title",
    "authors",
    "leaf_product",
    "account_name",
    "month",
)

BLANK = "blank"
INCOMPLETE = "incomplete"
BAD_DATE = "bad_date"
AUTH = "auth"
DUPLICATE = "duplicate"
REJECTED_EXPORT = "rejected_export"
DROP_STEPS = (BLANK, INCOMPLETE, BAD_DATE, AUTH, DUPLICATE)


def _all_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def _any_null(cols) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def tag_rows(rows: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Apply steps 1-6 as one projection.

    Returns the input's key columns and ``loaded_at`` (when present), the cleaned
    text columns, ``event_ts``, ``month`` and ``drop_reason`` (null for a row
    that survives to the dedup step). Cleaned values are computed for every row,
    so audits can look at what a dropped row would have become.
    """
    judged = {c: ws_trim(c) for c in SCRUBBED_COLUMNS if c in JUDGED_COLUMNS}
    others = {c: ws_trim(c) for c in SCRUBBED_COLUMNS if c not in JUDGED_COLUMNS}
    blank = rows.withColumn("_blank", _all_null(TEXT_COLUMNS)).withColumns(others)
    step1 = with_computed(blank, **judged, event_ts=parse_event_time("event_date"))
    step2 = step1.withColumns({c: null_tokens(c, cfg.scrub_tokens) for c in SCRUBBED_COLUMNS}).withColumns(
        {
            "event_action": F.lower("event_action"),
            "event_source": F.lower("event_source"),
            "_incomplete": _any_null(CRITICAL_COLUMNS),
        }
    )
    auth = is_in(F.col("event_action"), cfg.login_actions) | is_in(F.col("event_source"), cfg.login_hosts)
    # A blank row is incomplete too, so who only wants the rows that survive needn't know which are blank.
    reason = (
        F.when(F.col("_incomplete"), F.when(F.col("_blank"), F.lit(BLANK)).otherwise(F.lit(INCOMPLETE)))
        .when(F.col("event_ts").isNull(), F.lit(BAD_DATE))
        .when(auth, F.lit(AUTH))
    )
    return step2.withColumn("month", F.trunc("event_ts", "month")).withColumn("drop_reason", reason).drop(
        "_blank", "_incomplete"
    )


def key_hash() -> Column:
    """A 64-bit hash of the dedup key, placed first in the window key.

    Rows are still grouped by the exact key columns; leading with the hash
    lets the shuffle's sort compare one long for almost every pair of rows
    instead of several long strings.
    """
    return F.xxhash64(*DEDUP_KEY)


def dedup_window() -> Window:
    return Window.partitionBy(key_hash(), *DEDUP_KEY).orderBy("row_no")


def dedup_first(tagged: DataFrame) -> DataFrame:
    """Step 7: keep the lowest ``row_no`` of each dedup key among surviving rows."""
    survivors = tagged.where(F.col("drop_reason").isNull())
    return survivors.withColumn("_rn", F.row_number().over(dedup_window())).where(F.col("_rn") == 1).drop("_rn")


def mark_duplicates(tagged: DataFrame) -> DataFrame:
    """Add ``kept_row_no`` and ``kept_source`` (the surviving row of its dedup key) to rows reaching step 7.

    Rows dropped earlier keep a null ``kept_row_no``; a survivor whose
    ``row_no`` differs from ``kept_row_no`` is a duplicate. Only keys that several rows share
    are joined back. They come from an aggregate that combines map-side, so a key repeated very
    many times is reduced before the shuffle and adaptive execution can split
    its join partition. Rows dropped earlier are spread by a hash of their own.
    """
    survives = F.col("drop_reason").isNull()
    hashed = tagged.withColumn("_h", F.when(survives, key_hash()).otherwise(F.xxhash64("export_id", "row_no")))
    repeated = (
        hashed.where(survives)
        .groupBy("_h", *DEDUP_KEY)
        .agg(
            F.min("row_no").alias("_first_row_no"),
            F.min_by("event_source", "row_no").alias("_first_source"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where("_n > 1")
    )
    shared = F.col("_first_row_no").isNotNull()
    marked = hashed.join(repeated, ["_h", *DEDUP_KEY], "left").withColumns(
        {
            "kept_row_no": F.when(survives, F.coalesce("_first_row_no", "row_no")),
            "kept_source": F.when(survives, F.when(shared, F.col("_first_source")).otherwise(F.col("event_source"))),
        }
    )
    duplicate = F.when(F.col("row_no") != F.col("kept_row_no"), F.lit(DUPLICATE))
    return marked.withColumn("drop_reason", F.coalesce("drop_reason", duplicate)).drop("_h", "_first_row_no", "_first_source", "_n")


def drop_counts(tagged: DataFrame) -> DataFrame:
    """Rows removed per export and step, duplicates included: ``export_id, drop_reason, n``.

    One aggregate over the dedup key counts an export's surviving rows and its events; what they
    differ by are duplicates, so no row has to be marked as one.
    """
    survives = F.col("drop_reason").isNull()
    event = [F.when(survives, F.col(c)).alias(c) for c in DEDUP_KEY if c != "export_id"]
    per_event = tagged.groupBy("export_id", "drop_reason", *event).agg(F.count(F.lit(1)).alias("rows"))
    counts = per_event.groupBy("export_id", "drop_reason").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("events"))
    n = F.when(survives, F.col("rows") - F.col("events")).otherwise(F.col("rows")).alias("n")
    return counts.select("export_id", F.coalesce("drop_reason", F.lit(DUPLICATE)).alias("drop_reason"), n).where("n > 0")


def restrict_to_ok(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of exports whose header validates (a left-semi join on ``export_id``)."""
    return rows.join(ok_exports(files), "export_id", "left_semi")


def clean_rows(rows: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Steps 1-7 over rows already bound to canonical columns (any source)."""
    return dedup_first(tag_rows(rows, cfg)).select(*CLEAN_COLUMNS)


def clean_events(events: DataFrame, files: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Clean-profile events of every export whose header validates."""
    return clean_rows(restrict_to_ok(events, files), cfg)


def classify_rows(events: DataFrame, files: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Every landed row with the step that removes it (null if kept) and its kept row.

    Rows of exports whose header fails are tagged ``rejected_export``. Returns
    the cleaned columns, the landed cells prefixed ``orig_``, ``drop_reason``,
    ``kept_row_no`` and ``kept_source``.
    """
    status = ok_exports(files).withColumn("_ok", F.lit(True))
    original = [c for c in events.columns if c not in ("export_id", "row_no")]
    rows = events.join(status, "export_id", "left").select(
        "export_id",
        "row_no",
        "_ok",
        *[F.col(c).alias(f"orig_{c}") for c in original],
        *[F.col(c) for c in TEXT_COLUMNS],
    )
    tagged = tag_rows(rows, cfg)
    tagged = tagged.withColumn(
        "drop_reason", F.when(F.col("_ok").isNull(), F.lit(REJECTED_EXPORT)).otherwise(F.col("drop_reason"))
    ).drop("_ok")
    return mark_duplicates(tagged)


def step_counts(classified: DataFrame) -> DataFrame:
    """Per export: rows in, rows removed at each step, rows kept."""
    def n(reason: str) -> Column:
        return F.count(F.when(F.col("drop_reason") == reason, F.lit(1))).cast("bigint").alias(reason)

    return classified.groupBy("export_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_in"),
        *[n(r) for r in DROP_STEPS],
        F.count(F.when(F.col("drop_reason").isNull(), F.lit(1))).cast("bigint").alias("kept"),
    )
