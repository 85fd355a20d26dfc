"""Quality rules: fixed limits first, then robust outliers of each language and source.

Every text gets a few counts over its words and lines. Fixed limits drop texts that are too
short or mostly repeat themselves. The rest are compared with their own kind: for each
language and source, the minimum-covariance-determinant estimate finds the centre and the
covariance of the tightest three quarters of the texts, and a text far from that centre, by
Mahalanobis distance, is dropped. Junk can't widen the estimate, since it lies outside.

The estimate starts from the medians and, once more, from the plain mean. Each step then keeps
the ``TIGHTEST`` share of a group's texts that lie nearest and estimates anew from those; of
the two results, the one with the smaller determinant counts. Texts are ranked through classes of 5%
of distance, so a step is one aggregate that combines before the shuffle, however large a group is.

Most texts have no symbols and no repeated lines at all, so a plain covariance would be
singular. ``STATISTICS`` therefore gives each statistic a least spread.

Everything is built from SQL functions. Defined cases: a null text counts as empty and fails
the fixed limits; a null language or source is a group of its own; in groups of fewer than
``LEAST_GROUP`` texts nothing is usual, so only the fixed limits count; repeated rows
each get their own row; memory for a long text is in proportion to its words.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readlens.llm.tables import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

TIGHTEST = 0.75
STEPS = 6
LEAST_GROUP = 50
CUTOFF = 33.4  # squared distance that one in a million normal texts passes (chi-squared, 4 degrees)
CONSISTENCY = 1.49  # by how much the tightest three quarters understate a normal covariance of 4 statistics
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GROUP = ["lang", "source"]

# What texts are compared by, each with its least spread.
STATISTICS = {
    "ln(word_chars / n_words)": 0.1,
    "ln(1 + 1000 * n_symbols / word_chars)": 0.5,
    "ln(1 + 100 * n_dup_lines / n_words)": 0.5,
    "n_repeat_words / n_words": 0.1,
}
SPREADS = list(STATISTICS.values())
SIZE = len(STATISTICS)
PAIRS = list(combinations_with_replacement(range(SIZE), 2))


def repeated_windows(words: str, n: int = 3) -> Column:
    """The positions of windows of ``n`` words that occur again in the array ``words``, as pairs sorted by window.

    Windows are told apart by 64-bit hashes. A pair is null where its window occurs once.
    """
    starts = F.slice(words, 1, F.greatest(F.size(words) - (n - 1), F.lit(0)))
    hashed = F.transform(
        starts, lambda w, i: F.struct(F.xxhash64(w, *[F.get(words, i + k) for k in range(1, n)]).alias("window"), i.alias("at"))
    )
    return F.sort_array(hashed)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``COUNTS`` in place of the text."""
    others = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *others, F.array_remove(F.split(text, SPACE), "").alias("_words"), with_word.alias("_lines"), F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols")
    )
    sorted_windows = split.withColumn("_windows", repeated_windows("_words"))

    def twice(pair: Column, i: Column) -> Column:
        before, after = (F.get("_windows", i + step)["window"] for step in (-1, 1))
        return F.coalesce(pair["window"] == before, F.lit(False)) | F.coalesce(pair["window"] == after, F.lit(False))

    found = sorted_windows.withColumn("_at", F.sort_array(F.transform(F.filter("_windows", twice), lambda pair: pair["at"])))
    covered = F.transform("_at", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_at", i + 1) - at, F.lit(3))))
    return found.select(
        *others,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda total, n: total + n).cast("long").alias("n_repeat_words"),
    )


def estimate(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Mean ``m_i`` and Cholesky factor ``l_i_j`` of the covariance, from each group's sums."""
    means = sums.select(*keys, "n", *[(F.col(f"s_{i}") / F.col("n")).alias(f"m_{i}") for i in range(SIZE)], *[f"q_{i}_{j}" for i, j in PAIRS])
    least = [spread**2 for spread in SPREADS]
    covariance = {
        (j, i): F.greatest(F.col(f"q_{i}_{j}") / F.col("n") - F.col(f"m_{i}") * F.col(f"m_{j}"), F.lit(0.0)) + least[i]
        if i == j
        else F.col(f"q_{i}_{j}") / F.col("n") - F.col(f"m_{i}") * F.col(f"m_{j}")
        for i, j in PAIRS
    }
    found = means
    for j in range(SIZE):
        for i in range(j, SIZE):
            rest = covariance[i, j] - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            # Rounding can leave a diagonal a little under its least spread.
            entry = F.sqrt(F.greatest(rest, F.lit(least[i] / 2))) if i == j else rest / F.col(f"l_{j}_{j}")
            found = found.withColumn(f"l_{i}_{j}", entry)
    return found.select(*keys, *[f"m_{i}" for i in range(SIZE)], *[f"l_{j}_{i}" for i, j in PAIRS])


def distance() -> Column:
    """Squared Mahalanobis distance of ``x_i`` from a group's estimate."""
    solved: list[Column] = []
    for i in range(SIZE):
        rest = F.col(f"x_{i}") - F.col(f"m_{i}")
        for k, y in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{k}") * y
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((y * y for y in solved), F.lit(0.0))


def sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f"x_{i}").alias(f"s_{i}") for i in range(SIZE)],
        *[F.sum(F.col(f"x_{i}") * F.col(f"x_{j}")).alias(f"q_{i}_{j}") for i, j in PAIRS],
    ]


def of_group(rows: DataFrame, estimates: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the estimates of their language and source, nulls included."""
    named = estimates.withColumnsRenamed({c: f"_{c}" for c in GROUP})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
    return rows.join(named, same, how).drop(*[f"_{c}" for c in GROUP])


def first_estimates(rows: DataFrame) -> DataFrame:
    """Two starts for each group: medians with the quartiles' spread, and the plain mean and covariance."""
    quartiles = rows.groupBy(*GROUP).agg(
        *[F.percentile(F.round(f"x_{i}", 3), F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias(f"p_{i}") for i in range(SIZE)]
    )
    spread = [F.greatest((F.col(f"p_{i}")[2] - F.col(f"p_{i}")[0]) / 1.349, F.lit(s)) for i, s in enumerate(SPREADS)]
    by_median = quartiles.select(
        *GROUP,
        F.lit("median").alias("start"),
        *[F.col(f"p_{i}")[1].alias(f"m_{i}") for i in range(SIZE)],
        *[(spread[i] if i == j else F.lit(0.0)).alias(f"l_{j}_{i}") for i, j in PAIRS],
    )
    plain = rows.groupBy(*GROUP).agg(*sums()).withColumn("start", F.lit("mean"))
    return by_median.unionByName(estimate(plain, [*GROUP, "start"]))


def tightest(rows: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of every group in ``rows`` (``lang, source, x_0, ...``)."""
    keys = [*GROUP, "start"]
    found = stored(first_estimates(rows), "estimates")
    for _ in range(STEPS):
        near = F.floor(F.log(distance() + 1e-9) * 20).alias("class")
        classes = of_group(rows, found).groupBy(*keys, near).agg(*sums())
        nearer = F.sum("n").over(Window.partitionBy(*keys).orderBy("class")) - F.col("n")
        group = F.sum("n").over(Window.partitionBy(*keys))
        chosen = classes.withColumn("_nearer", nearer).withColumn("_group", group).where(F.col("_nearer") < TIGHTEST * F.col("_group"))
        totals = [c for c in classes.columns if c not in (*keys, "class")]
        found = stored(estimate(chosen.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in totals]), keys), "estimates")
    volume = sum((F.log(f"l_{i}_{i}") for i in range(SIZE)), F.lit(0.0))
    values = [c for c in found.columns if c not in keys]
    best = found.groupBy(*GROUP).agg(F.min_by(F.struct(*values), F.struct(volume, "start")).alias("best"))
    return best.select(*GROUP, "best.*")


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Which texts pass the fixed limits and are no outliers.

    Returns one row per row of ``docs``: ``doc_id``, ``COUNTS``, ``base_failed``, ``kept`` and
    ``distance`` (squared, null where the text was not compared).
    """
    named = docs.select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).alias("text")
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = stored(text_counts(named).withColumn("base_failed", failed), "text-counts")
    compared = counted.withColumns({f"x_{i}": F.when(~F.col("base_failed"), F.expr(x)) for i, x in enumerate(STATISTICS)})
    passed = compared.where(~F.col("base_failed"))
    large = passed.groupBy(*GROUP).count().where(F.col("count") >= LEAST_GROUP).drop("count")
    usual = of_group(tightest(passed.select(*GROUP, *[f"x_{i}" for i in range(SIZE)])), large, "left_semi")
    apart = (distance() / CONSISTENCY).alias("distance")
    judged = of_group(compared, usual, "left").select("doc_id", *COUNTS, "base_failed", apart)
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "distance")
