"""URL filters: site rules first, association rules for the rest.

A site rule names a host and a path, like ``example.net/en/``. It covers the host and all
its subdomains where the URL's path starts with the rule's, and the longest rule wins.

URLs that no rule covers are judged by association rules: Spark's FP-growth mines
combinations of URL tokens that go with a bad label, and rules with enough support and
confidence are kept. Tokens that always occur together in the labelled URLs, like the
parameters of a tracking link, are mined as one item, named after the first of them, and any
of them stands for it later on; so mining stays short and no rule is lost. To match them, each rule is filed under its rarest token only, so a
URL meets just the rules that it may fulfil, and the rest of the combination is checked
on the spot.

Defined cases: a null URL, or one without ``://``, has an empty host and path, no tokens
and the verdict ``allow``; URLs are judged by their text, so repeated rows agree; without
labels, or without rules good enough, the verdict is ``allow``.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readlens.llm.tables import if_few, join_groups, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BAD = "label:bad"
ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def site_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (by host and path) that covers a URL, or null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        site, slash, below = rule.partition("/")
        covers = ((host == site) | host.endswith("." + site)) & path.startswith(slash + below)
        found.append(F.when(covers, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def url_tokens(url: Column) -> Column:
    """The distinct host labels, path parts without digits, file ending and query keys of a URL."""
    labels = F.transform(F.split(host_of(url), r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.regexp_extract_all(path_of(url), F.lit(r"[^/.\d]+"), F.lit(0)), lambda x: F.concat(F.lit("path:"), x))
    keys = F.transform(
        F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)="), F.lit(1)), lambda x: F.concat(F.lit("key:"), x)
    )
    return F.array_distinct(F.filter(F.concat(labels, parts, keys), lambda x: x != "host:"))


def token_items(urls: DataFrame, least: float) -> DataFrame:
    """``token, item`` of the tokens in at least ``least`` of the labelled ``urls`` (``url, n``).

    Tokens found in exactly the same URLs share an item.
    """
    places = F.sum(F.xxhash64("url").cast("decimal(20,0)"))
    counted = urls.select("url", "n", F.explode(url_tokens(F.col("url"))).alias("token")).groupBy("token")
    found = counted.agg(F.sum("n").alias("n"), places.alias("places")).where(F.col("n") >= least)
    return found.select("token", F.min("token").over(Window.partitionBy("n", "places")).alias("item"))


def with_items(urls: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct ``urls`` with the array ``items`` of what their tokens stand for."""
    tokens = urls.select("*", F.explode_outer(url_tokens(F.col("url"))).alias("token"))
    return tokens.join(if_few(items), "token", "left").groupBy(*urls.columns).agg(F.collect_set("item").alias("items"))


def mine_rules(labelled: DataFrame, support: float, confidence: float, least_bad: int) -> tuple[DataFrame, DataFrame]:
    """``needs, confidence`` of the combinations of items that go with a bad label, and each token's item.

    ``labelled`` has ``url`` and a boolean ``bad``. ``support`` is the least share of
    labelled URLs that hold the combination and are bad, ``least_bad`` their least number, so
    that a few URLs of a small table make no rule by chance.
    """
    known = labelled.where("url IS NOT NULL AND bad IS NOT NULL").groupBy("url", "bad").agg(F.count(F.lit(1)).alias("n"))
    known = stored(known, "labelled-urls")
    total = max(known.agg(F.sum("n")).first()[0] or 0, 1)
    enough = (least_bad - 0.5) / total  # half a URL less, for rounding
    least = min(max(support, enough), 1.0)
    items = stored(token_items(known.groupBy("url").agg(F.sum("n").alias("n")), least * total), "url-items")
    label = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array())
    baskets = with_items(known, items).select(F.concat("items", label).alias("items"), F.explode(F.sequence(F.lit(1), "n")))
    model = FPGrowth(itemsCol="items", minSupport=least, minConfidence=confidence).fit(baskets)
    good = (F.col("consequent")[0] == BAD) & (F.col("support") >= enough)
    return model.associationRules.where(good).select(F.col("antecedent").alias("needs"), "confidence"), items


def matched(urls: DataFrame, rules: DataFrame, items: DataFrame) -> DataFrame:
    """``url, rule_confidence`` of the distinct ``urls`` that fulfil a rule, by the surest one."""
    rules = stored(rules, "url-rules")
    found = stored(with_items(urls.select("url").distinct(), items), "url-tokens")
    in_rules = rules.select(F.explode("needs").alias("item")).distinct()
    met = found.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("urls"))
    rarity = in_rules.join(met, "item", "left").fillna(0, subset=["urls"])
    filed = (
        rules.select("needs", "confidence", F.explode("needs").alias("item"))
        .join(rarity, "item")
        .groupBy("needs", "confidence")
        .agg(F.min(F.struct("urls", "item")).alias("rarest"))
        .select("needs", "confidence", "rarest.item")
    )
    return (
        found.select("url", "items", F.explode("items").alias("item"))
        .join(filed, "item")
        .where(F.size(F.array_except("needs", "items")) == 0)
        .groupBy("url")
        .agg(F.max("confidence").alias("rule_confidence"))
    )


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    site_rules: dict[str, str],
    support: float = 0.001,
    confidence: float = 0.6,
    least_bad: int = 5,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """A verdict for every URL: its site rule's (``site_rules`` maps rules to verdicts), else the mined rules'.

    Returns ``page_id, host, path, rule, verdict, rule_confidence``.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("page_id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("rule", site_rule(F.col("host"), F.col("path"), site_rules))
    open_urls = rows.where("rule IS NULL AND url IS NOT NULL").select("url")
    found = matched(open_urls, *mine_rules(labelled, support, confidence, least_bad))
    by_site = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in site_rules.items()], F.lit(None))
    by_tokens = F.when(F.col("rule_confidence").isNotNull(), BLOCK).otherwise(ALLOW)
    return join_groups(rows, found, "url").select(
        "page_id", "host", "path", "rule", F.coalesce(by_site, by_tokens).alias("verdict"), "rule_confidence"
    )
