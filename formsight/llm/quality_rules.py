"""Reject documents whose text statistics are far from those of their language and source.

Plain limits catch very short and very repetitive texts.  The others are judged
together: a few statistics of each text form a vector, and the minimum
covariance determinant gives each group of language and source a centre and a
covariance that outliers do not distort.  Concentration steps find it: keep the
documents nearest to the present centre, estimate again from those alone, and
repeat; of several starts the one with the smallest determinant wins.

Everything runs as DataFrame expressions.  A group is only ever summed up,
never gathered, so one source may hold most of the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsight.session import ensure_checkpoint_dir, work_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The share of each group that the estimate rests on.
CORE = 0.75
STEPS = 4
# A source with fewer documents is judged by all of its language, a language with fewer by all documents.
MIN_GROUP = 100
# Estimates of up to this many groups are sent to every task instead of sending it the documents of each group.
BROADCAST_GROUPS = 10_000
# Squared distance beyond which a text is rejected: one normal vector in a thousand lies farther out
# (the 99.9 % quantile of chi-square with four degrees of freedom).
CUTOFF = 18.467
# The median of the same distribution.
_MEDIAN = 3.357
# Smallest standard deviation of each statistic that counts: a group without any spread rejects no small difference.
# Bars between the cells of a table are no stray symbols, so they have a statistic of their own: one for every
# two words is near enough to none, one behind nearly every word, as in menus and link lists, is not.
FLOORS = {"length": 0.03, "symbols": 0.05, "separators": 0.15, "repeats": 0.08}
_SPACE = "[ \\t\\n\\x0B\\f\\r]+"


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of three that occur twice or more."""

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3)))), F.lit(0), lambda total, n: total + n
        )

    def again(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        twice = _let(ordered, lambda o: F.filter(o, lambda x, i: (
            F.coalesce(F.get(o, i + 1)["run"] == x["run"], F.lit(False)) | F.coalesce(F.get(o, i - 1)["run"] == x["run"], F.lit(False))
        )))
        return _let(F.sort_array(F.transform(twice, lambda x: x["at"])), covered)

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)))
    counted = _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(again(r)))
    return F.when(F.size(words) < 4, 0).otherwise(counted)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and counts of each whole text; a NULL text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, _SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
    counted = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
        (F.size(w) - F.size(F.array_remove(w, "|"))).cast("long").alias("n_separators"),
    ))
    return docs.select(
        "doc_id", "lang", "source", counted.alias("counted"),
        (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", "counted.*", "n_symbols", "n_dup_lines")


def _centred(names: list[str]) -> list[tuple[str, Column]]:
    """The squared Mahalanobis distance, built up by solving with the Cholesky factor ``l<row><column>``."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = reduce(lambda total, j: total - F.col(f"l{i}{j}") * solved[j], range(i), F.col(name) - F.col(f"m{i}"))
        solved.append(rest / F.col(f"l{i}{i}"))
    return reduce(lambda total, y: total + y * y, solved, F.lit(0.0))


def _estimate(core: DataFrame, keys: list[str], floors: dict[str, float]) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group."""
    names = list(floors)
    found = core.groupBy(*keys).agg(
        *[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)],
        *[F.covar_pop(a, b).alias(f"c{i}{j}") for i, a in enumerate(names) for j, b in enumerate(names) if j <= i],
    )
    for i, name in enumerate(names):
        for j in range(i + 1):
            rest = reduce(lambda total, k: total - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"c{i}{j}"))
            # Adding the floor's variance keeps the matrix invertible.
            found = found.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[name] ** 2) if i == j else rest / F.col(f"l{j}{j}"))
    volume = reduce(lambda a, b: a * b, [F.col(f"l{i}{i}") for i in range(len(names))])
    return found.withColumn("volume", volume).drop(*[f"c{i}{j}" for i in range(len(names)) for j in range(i + 1)])


def robust_distances(vectors: DataFrame, group: str, floors: dict[str, float], core: float = CORE, steps: int = STEPS) -> DataFrame:
    """``vectors`` with ``distance``: the squared robust distance from the centre of their ``group``.

    ``floors`` names the statistics and the least standard deviation of each.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    names = list(floors)
    medians = vectors.groupBy(group).agg(*[F.percentile_approx(n, 0.5, 1000).alias(f"mid_{n}") for n in names]).checkpoint()
    few = medians.count() <= BROADCAST_GROUPS

    def of_groups(estimates: DataFrame) -> DataFrame:
        return F.broadcast(estimates) if few else estimates

    offsets = [((F.col(n) - F.col(f"mid_{n}")) / floors[n]) ** 2 for n in names]
    # One start looks at all statistics together, the others at one each.
    starts = F.array(reduce(lambda a, b: a + b, offsets), *offsets)
    tried = vectors.join(of_groups(medians), group).select(group, *names, F.posexplode(starts).alias("start", "distance"))
    keys = [group, "start"]
    for _ in range(steps):
        reach = tried.groupBy(*keys).agg(F.percentile_approx("distance", core, 1000).alias("reach"))
        shape = _estimate(tried.join(of_groups(reach), keys).where("distance <= reach"), keys, floors).checkpoint()
        every = vectors.crossJoin(F.broadcast(vectors.sparkSession.range(len(names) + 1).select(F.col("id").cast("int").alias("start"))))
        tried = every.join(of_groups(shape), keys).select(*keys, *names, _centred(names).alias("distance"))
    best = shape.groupBy(group).agg(F.min_by(F.struct(*[c for c in shape.columns if c not in keys]), F.struct("volume", "start")).alias("b")).select(group, "b.*")
    judged = vectors.join(of_groups(best), group).withColumn("distance", _centred(names)).select(*vectors.columns, "distance")
    # The core spreads less than the whole group; the median distance tells by how much.
    scale = judged.groupBy(group).agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / _MEDIAN, F.lit(1.0)).alias("scale"))
    return judged.join(of_groups(scale), group).withColumn("distance", F.col("distance") / F.col("scale")).drop("scale")


def judge_quality(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Counts of each text, ``base_failed`` for the plain limits, ``distance``, and ``kept``.

    A NULL language or source is a group like any other.  Empty texts fail the
    plain limits and have a NULL ``distance``; repeated rows are judged each;
    other columns are ignored.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "text-statistics")
    text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    ).write.parquet(folder)
    stored = spark.read.parquet(folder)
    # Lists keep NULL, empty and joined names apart.
    levels = [F.to_json(F.array(*c)) for c in (["lang", "source"], ["lang"], [])]
    sized = stored.where("not base_failed").groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    in_language = F.sum("n").over(Window.partitionBy("lang"))
    judge = F.when(F.col("n") >= MIN_GROUP, levels[0]).when(in_language >= MIN_GROUP, levels[1]).otherwise(levels[2])
    sources = sized.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), judge.alias("judge"), F.array(*levels).alias("levels"))
    # Each document counts in every group that judges some document, and is judged by one.
    groups = (
        sources.select("_lang", "_source", "judge", F.explode("levels").alias("group"))
        .join(sources.select(F.col("judge").alias("group")).distinct(), "group").withColumn("judges", F.col("group") == F.col("judge"))
    )
    # Never 0: a text of nothing but separators repeats itself and has failed already.
    cells = F.col("n_words") - F.col("n_separators")
    vectors = (
        stored.where("not base_failed")
        .join(groups, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
        .select(
            "doc_id", "n_words", "group", "judges",
            F.log((F.col("word_chars") - F.col("n_separators")) / cells).alias("length"),
            F.sqrt((F.col("n_symbols") - F.col("n_separators")) / F.col("word_chars")).alias("symbols"),
            (F.col("n_separators") / cells).alias("separators"),
            # Repeats come by the line, not by the word: a root would make one line said twice stand out.
            (F.col("n_repeat_words") / F.col("n_words")).alias("repeats"),
        )
    )
    far = robust_distances(vectors, "group", FLOORS).where("judges").groupBy("doc_id").agg(F.max("distance").alias("distance"))
    return stored.join(far, "doc_id", "left").withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics of every document and whether it is good enough to keep."""
    judged = judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.coalesce("kept", F.lit(False)).alias("kept"), "distance")
