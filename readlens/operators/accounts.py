"""Accounts: which client an export reports on, and KPIs rolled up per account.

An export's account is the most frequent trimmed account name in its cleaned
rows (ties to the smallest), else the account carried in its file name.
Per-account rollups join each export's cleaned rows to that one-row-per-export
mapping; the mapping grows with the number of exports, so the join strategy is
left to adaptive execution, which broadcasts it only when its measured size is
under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readlens.config import DEFAULT, CleanConfig
from readlens.functions.labels import filename_account
from readlens.functions.numbers import count_if
from readlens.functions.text import folded, ws_trim
from readlens.operators.metrics import channel, finish_kpis, is_click, is_download, is_email, is_open
from readlens.operators.rankings import top_values
from readlens.plans.storage import stored


def detect_account(clean: DataFrame, exports: DataFrame) -> DataFrame:
    """``export_id, detected_account, filename_account, account`` for each listed export."""
    name = ws_trim("account_name")
    detected = (
        clean.select("export_id", name.alias("value"))
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
        .groupBy("export_id")
        .agg(F.mode("value", True).alias("detected_account"))
    )
    out = exports.select("export_id").join(detected, "export_id", "left")
    fn = filename_account(F.col("export_id"))
    return out.select(
        "export_id",
        "detected_account",
        fn.alias("filename_account"),
        F.coalesce(F.col("detected_account"), fn).alias("account"),
    )


def account_mismatch(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows whose trimmed account name differs from the export's detected account."""
    value = ws_trim("account_name")
    rows = clean.select("export_id", value.alias("value")).where(F.col("value").isNotNull() & (F.col("value") != ""))
    detected = accounts.where(F.col("detected_account").isNotNull()).select("export_id", "detected_account")
    return (
        rows.join(detected, "export_id")
        .where(F.col("value") != F.col("detected_account"))
        .groupBy("export_id", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def with_account(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    return clean.join(accounts.select("export_id", "account"), "export_id")


def account_portfolio_kpis(clean: DataFrame, accounts: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Headline KPIs per account across all its exports; readers counted once per account."""
    n_exports = accounts.groupBy("account").agg(F.count(F.lit(1)).cast("bigint").alias("n_exports"))
    agg = (
        with_account(clean, accounts)
        .groupBy("account")
        .agg(
            F.min("event_ts").alias("date_min"),
            F.max("event_ts").alias("date_max"),
            count_if(is_open(cfg)).alias("total_opens"),
            F.count_distinct(F.when(is_open(cfg), F.col("contact_name"))).cast("bigint").alias("unique_readers"),
            count_if(is_click(cfg)).alias("total_clicks"),
            count_if(is_download(cfg)).alias("total_downloads"),
        )
    )
    return finish_kpis(n_exports.join(agg, "account", "left"), "account", "n_exports")


def account_channel_mix(clean: DataFrame, accounts: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Opens per account split into email, portal and other, with shares."""
    ch = channel(cfg)
    agg = (
        with_account(clean.where(is_open(cfg)), accounts)
        .groupBy("account")
        .agg(
            count_if(ch == "email").alias("email_opens"),
            count_if(ch == "portal").alias("portal_opens"),
            count_if(ch == "other").alias("other_opens"),
        )
    )
    every = accounts.select("account").distinct()
    full = every.join(agg, "account", "left").fillna(0, subset=["email_opens", "portal_opens", "other_opens"])
    total = (F.col("email_opens") + F.col("portal_opens") + F.col("other_opens")).cast("double")
    return full.select(
        "account",
        "email_opens",
        "portal_opens",
        "other_opens",
        F.when(total > 0, F.col("email_opens") / total).alias("email_share"),
        F.when(total > 0, F.col("portal_opens") / total).alias("portal_share"),
    )


def account_top_reports(clean: DataFrame, accounts: DataFrame, cfg: CleanConfig = DEFAULT, k: int = 5) -> DataFrame:
    """The k report titles with the most email opens per account."""
    opens = with_account(clean.where(is_open(cfg) & is_email(cfg)), accounts)
    return top_values(opens, F.col("report_title"), k, by="account")


def account_uses(clean: DataFrame, typed: DataFrame, files: DataFrame) -> DataFrame:
    """``name, uses``: every account name with the number of exports that it occurs for.

    Names come from cleaned rows, from what users typed in report requests (``account_input``), and from file names.
    """
    places = [
        clean.select("export_id", ws_trim("account_name").alias("name")),
        typed.select("export_id", ws_trim("account_input").alias("name")),
        files.select("export_id", ws_trim(filename_account(F.col("export_id"))).alias("name")),
    ]
    named = places[0].unionByName(places[1]).unionByName(places[2]).where("name != ''").distinct()
    return named.groupBy("name").agg(F.count(F.lit(1)).alias("uses"))


def name_variants(names: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of names (``name, uses``) that at most ``edits`` (1 or 2) edits turn into each other.

    Two texts within k edits always have a text in common after taking at most k characters out of each.
    So each name is filed under all such shortened texts, names that meet are compared by edit
    distance, and names that have little in common never meet. A name of n characters has some n * n / 2 entries.
    """
    forms = stored(names.withColumn("form", folded("name")), "account_names")
    distinct = forms.select("form").distinct()
    size = F.length("form")
    cut = distinct.select("form", F.explode(F.sequence(F.lit(0), size)).alias("i"))  # 0 takes nothing out
    cut = cut.select("form", "i", F.explode(F.sequence(F.col("i"), size if edits > 1 else F.col("i"))).alias("j")).where("i > 0 OR j = 0")
    before, between = F.substring("form", F.lit(1), F.col("i") - 1), F.substring("form", F.col("i") + 1, F.col("j") - F.col("i") - 1)
    shorter = F.when(F.col("i") == 0, F.col("form")).otherwise(F.concat(before, between, F.substring("form", F.col("j") + 1, size)))
    filed = stored(cut.select("form", F.xxhash64(shorter).alias("key")).distinct(), "account_name_cuts")
    other = filed.select("key", F.col("form").alias("other"))
    met = filed.join(other, "key").where("form <= other").select("form", "other").distinct()
    near = met.withColumn("edits", F.levenshtein("form", "other")).where(F.col("edits") <= edits)
    first, second = (forms.select(F.col("form").alias(f), F.struct((-F.col("uses")).alias("less"), "name").alias(side)) for f, side in (("form", "a"), ("other", "b")))
    pairs = near.join(first, "form").join(second, "other").where("form != other OR a.name < b.name")
    account, variant = F.least("a", "b"), F.greatest("a", "b")
    return pairs.select(
        account["name"].alias("account"),
        variant["name"].alias("variant"),
        F.col("edits").cast("int").alias("edits"),
        (-account["less"]).alias("account_uses"),
        (-variant["less"]).alias("variant_uses"),
    )
