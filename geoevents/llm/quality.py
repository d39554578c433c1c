"""Quality rules: fixed limits, then robust multivariate outliers.

Each language and source has its own minimum-covariance-determinant
estimate: centre and covariance of the most concentrated three quarters of
its documents.  A document whose transformed statistics lie too far from the
centre, by Mahalanobis distance, is rejected.  Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.llm.frames import written

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
RUN = 5
#: Statistics of a document and the deviation that is tolerated in any group.
TOLERANCE = {"word_length": 0.1, "symbols": 0.05, "capitals": 0.1, "repeats": 0.1}
#: Share of a group that the estimate rests on, and the factor that makes its covariance that of
#: the whole group if the four statistics are normal.
CORE = 0.75
CONSISTENCY = 1.485
STEPS = 4
#: Share of normal documents that may be rejected.
TAIL = 1e-5


def chi_square_limit(tail: float) -> float:
    """The value that a chi-square variable with four degrees of freedom exceeds with probability ``tail``."""
    x = 0.0
    for _ in range(100):  # solves exp(-x / 2) * (1 + x / 2) = tail
        x = 2 * (math.log1p(x / 2) - math.log(tail))
    return x


#: Squared distance of the four statistics beyond which a document is rejected.
CUTOFF = chi_square_limit(TAIL)


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts of each whole text; null has no words."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("_words", F.array_remove(F.split(text, SPACE), ""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    word = F.col("_words")
    windows = F.when(F.size(word) >= RUN, F.transform(
        F.sequence(F.lit(0), F.size(word) - RUN), lambda i: F.xxhash64(*[word[i + k] for k in range(RUN)])))
    rows = rows.select("*", lines.alias("_lines"), windows.alias("_windows"),
                       F.length(F.array_join("_words", "")).cast("long").alias("word_chars"))
    rows = rows.withColumn("_placed", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    rows = rows.withColumn("_repeated", F.when(F.col("_placed").isNotNull(), repeated_places(F.col("_placed"))))
    covered = F.aggregate(
        "_repeated", F.struct(F.lit(0).alias("n"), F.lit(-RUN).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(RUN), i - acc["last"])).alias("n"), i.alias("last")))["n"]
    return rows.select(
        *docs.columns, F.size("_words").cast("long").alias("n_words"), "word_chars",
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"))


def repeated_places(placed: Column) -> Column:
    """Places, in order, of the windows that occur more than once, from (hash, place) sorted."""
    same = F.filter(F.sequence(F.lit(0), F.size(placed) - 1), lambda k: (
        F.equal_null(F.get(placed, k)["h"], F.get(placed, k - 1)["h"])
        | F.equal_null(F.get(placed, k)["h"], F.get(placed, k + 1)["h"])))
    return F.sort_array(F.transform(same, lambda k: F.get(placed, k)["i"]))


def statistics() -> dict[str, Column]:
    """Transformed statistics, close to normal in running prose."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {"word_length": F.log(chars / n), "symbols": F.log1p(F.col("n_symbols") / n),
            "capitals": F.sqrt(F.col("n_capitals") / chars), "repeats": F.sqrt(F.col("n_repeat_words") / n)}


def group() -> Column:
    """Language and source as one key, in which null is a value like any other."""
    return F.to_json(F.struct("lang", "source"))


def with_root(groups: DataFrame) -> DataFrame:
    """Add the Cholesky root r_i_j of the covariance c_i_j."""
    names = list(TOLERANCE)
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            rest = F.col(f"c_{a}_{b}")
            for k in names[:j]:
                rest -= F.col(f"r_{a}_{k}") * F.col(f"r_{b}_{k}")
            groups = groups.withColumn(f"r_{a}_{b}", F.sqrt(rest) if i == j else rest / F.col(f"r_{b}_{b}"))
    return groups.select("group", *[c for c in groups.columns if c[:2] in ("m_", "r_")])


def with_distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``distance``, squared, of each row from the centre of its group."""
    rows = rows.join(groups, "group", "left")
    names = list(TOLERANCE)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest -= F.col(f"r_{a}_{b}") * F.col(f"y_{b}")
        rows = rows.withColumn(f"y_{a}", rest / F.col(f"r_{a}_{a}"))
    return rows.withColumn("distance", sum(F.col(f"y_{a}") ** 2 for a in names))


def estimate(rows: DataFrame) -> DataFrame:
    """Centre and covariance root of the core of each group, from rows (group, statistics).

    Starts from medians and median deviations; each step then takes the
    documents nearest to the last centre.  The tolerated deviation is part
    of every covariance, so groups without spread, and of one document, work.
    """
    names = list(TOLERANCE)
    middle = written(rows.groupBy("group").agg(*[F.percentile_approx(a, 0.5).alias(f"m_{a}") for a in names]), "medians")
    spread = rows.join(middle, "group").groupBy("group").agg(
        *[F.first(f"m_{a}").alias(f"m_{a}") for a in names],
        *[(F.pow(1.4826 * F.percentile_approx(F.abs(F.col(a) - F.col(f"m_{a}")), 0.5), 2) + TOLERANCE[a] ** 2)
          .alias(f"c_{a}_{a}") for a in names])
    zero = {f"c_{a}_{b}": F.lit(0.0) for i, a in enumerate(names) for b in names[:i]}
    groups = written(with_root(spread.withColumns(zero)), "centres")
    for _ in range(STEPS):
        far = with_distance(rows, groups).select("group", *names, "distance")
        edge = written(far.groupBy("group").agg(F.percentile_approx("distance", CORE).alias("edge")), "edges")
        core = far.join(edge, "group").where("distance <= edge").groupBy("group").agg(
            *[F.avg(a).alias(f"m_{a}") for a in names],
            *[(F.covar_pop(a, b) * CONSISTENCY + (TOLERANCE[a] ** 2 if a == b else 0.0)).alias(f"c_{a}_{b}")
              for i, a in enumerate(names) for b in names[:i + 1]])
        groups = written(with_root(core), "centres")
    return groups


def judge(docs: DataFrame) -> DataFrame:
    """Counts of each document, ``base_failed``, ``distance`` and ``kept``; the text is left out.

    A document fails the fixed rules with fewer than 10 words, a null text
    included, or with over a fifth of its words in repeated windows.  It is
    kept if it passes them and is no outlier of its language and source.
    """
    rows = measure(docs.select("doc_id", "text", "lang", "source")).drop("text")
    rows = rows.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    rows = written(rows.select("*", group().alias("group"), *[c.alias(n) for n, c in statistics().items()]), "statistics")
    passed = rows.where("not base_failed").select("group", *TOLERANCE)
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)
    return with_distance(rows, estimate(passed)).withColumn("kept", kept).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept")
