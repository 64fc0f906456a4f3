"""Rankings and counts over the stats delivery.

Every job reads the delivered rows, conforms them (the total becomes a strict
32-bit integer, NULL when unreadable) and answers one question.  Functions
named ``*_of`` take an already conformed DataFrame, so they also run on a
laid-out catalog table; the plain names take ``(spark, tables_dir)``.

A *base row* has a NULL ``variation``; every other row is a variant, even with
an empty label.  Text is compared exactly and sorted in binary (code point)
order.  Each ``*_SQL`` constant states the same result in SQL over the
delivered table ``species_forms``; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.functions.values import FLAT_COLUMNS, STAT_COLUMNS, strict_int
from formsight.operators.counting import count_by
from formsight.operators.joins import DEFAULT_HOT_KEY_ROWS, join_unique
from formsight.operators.nearest import nearest_labels
from formsight.operators.ranking import rank_by, score_order, top_k_per_group
from formsight.operators.sketches import approx_distinct, approx_percentiles, heavy_hitters
from formsight.operators.skyline import unbeaten_vectors
from formsight.sources.tables import read_forms, read_table

FORMS_TABLE = "species_forms"

# The conformed stats rows in SQL: the strict integer reading of the total.
CONFORMED_FORMS_SQL = """
forms AS (
  SELECT name, variation, type1, type2,
         CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+')
              THEN try_cast(trim(total) AS INTEGER) END AS total,
         hp, attack, defense, specialatk, specialdef, speed
  FROM species_forms
)"""


def _with_forms(query: str) -> str:
    return f"WITH {CONFORMED_FORMS_SQL}\n{query.strip()}\n"


def is_base():
    return F.col("variation").isNull()


# --- rankings of base forms -------------------------------------------------

def base_total_ranking(forms: DataFrame, descending: bool = True, k: int | None = None) -> DataFrame:
    """Base rows as ``name, total``, ranked by total; repeats kept, no limit unless ``k``."""
    return rank_by(forms, "name", "total", descending=descending, where=is_base(), k=k)


def highest_base_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every base form ranked by total, highest first, NULL totals last."""
    return base_total_ranking(read_forms(spark, tables_dir), descending=True)


def lowest_base_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every base form ranked by total, lowest first, NULL totals first."""
    return base_total_ranking(read_forms(spark, tables_dir), descending=False)


def top_k_base(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The first ``k`` rows of the highest-first ranking, as a user sees them."""
    return base_total_ranking(read_forms(spark, tables_dir), descending=True, k=k)


def bottom_k_base(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The first ``k`` rows of the lowest-first ranking (NULL totals first)."""
    return base_total_ranking(read_forms(spark, tables_dir), descending=False, k=k)


HIGHEST_BASE_TOTAL_SQL = _with_forms("""
SELECT name, total FROM forms WHERE variation IS NULL
ORDER BY total DESC NULLS LAST, name ASC NULLS FIRST""")

LOWEST_BASE_TOTAL_SQL = _with_forms("""
SELECT name, total FROM forms WHERE variation IS NULL
ORDER BY total ASC NULLS FIRST, name ASC NULLS FIRST""")

TOP_K_BASE_SQL = _with_forms("""
SELECT name, total FROM forms WHERE variation IS NULL
ORDER BY total DESC NULLS LAST, name ASC NULLS FIRST LIMIT 20""")

BOTTOM_K_BASE_SQL = _with_forms("""
SELECT name, total FROM forms WHERE variation IS NULL
ORDER BY total ASC NULLS FIRST, name ASC NULLS FIRST LIMIT 20""")


def rank_base_by_stat_of(forms: DataFrame, stat: str = "speed") -> DataFrame:
    """Base rows as ``name, score`` ranked by one component stat, highest first."""
    if stat not in STAT_COLUMNS:
        raise ValueError(f"stat must be one of {STAT_COLUMNS}, got {stat!r}")
    return rank_by(forms, "name", stat, descending=True, where=is_base(), score_alias="score")


def rank_base_by_stat(spark: SparkSession, tables_dir: str, stat: str = "speed") -> DataFrame:
    """Every base form ranked by one chosen stat, highest first."""
    return rank_base_by_stat_of(read_forms(spark, tables_dir), stat)


RANK_BASE_BY_STAT_SQL = """
SELECT name, speed AS score FROM species_forms WHERE variation IS NULL
ORDER BY score DESC NULLS LAST, name ASC NULLS FIRST
"""


# --- rankings of one variant label -------------------------------------------

def variant_total_ranking(forms: DataFrame, label: str, descending: bool = True) -> DataFrame:
    """Rows carrying exactly ``label`` as ``name, variation, total``, ranked by total."""
    return rank_by(forms, "name", "total", descending=descending,
                   where=F.col("variation") == F.lit(label), extra=("variation",))


def highest_variant_total(spark: SparkSession, tables_dir: str, label: str = "Prime") -> DataFrame:
    """Forms with one variant label, highest total first."""
    return variant_total_ranking(read_forms(spark, tables_dir), label, descending=True)


def lowest_variant_total(spark: SparkSession, tables_dir: str, label: str = "Prime") -> DataFrame:
    """Forms with one variant label, lowest total first."""
    return variant_total_ranking(read_forms(spark, tables_dir), label, descending=False)


HIGHEST_VARIANT_TOTAL_SQL = _with_forms("""
SELECT name, variation, total FROM forms WHERE variation = 'Prime'
ORDER BY total DESC NULLS LAST, name ASC NULLS FIRST""")

LOWEST_VARIANT_TOTAL_SQL = _with_forms("""
SELECT name, variation, total FROM forms WHERE variation = 'Prime'
ORDER BY total ASC NULLS FIRST, name ASC NULLS FIRST""")


# --- grouped counts ----------------------------------------------------------

def variation_counts_of(forms: DataFrame) -> DataFrame:
    """``variation_count, variation`` per variant label, most common first."""
    counted = count_by(forms, ["variation"], counted="variation", alias="variation_count",
                       where=F.col("variation").isNotNull())
    return counted.select("variation_count", "variation")


def most_variations_of(forms: DataFrame) -> DataFrame:
    """``name, variation_count``: variant rows per entity (rows, not distinct labels)."""
    return count_by(forms, ["name"], counted="variation", alias="variation_count",
                    where=F.col("variation").isNotNull())


def primary_type_counts_of(forms: DataFrame) -> DataFrame:
    """``primary_type, type_count`` over all rows; a NULL type forms a group counted as 0."""
    typed = forms.select(F.col("type1").alias("primary_type"))
    return count_by(typed, ["primary_type"], counted="primary_type", alias="type_count")


def secondary_type_counts_of(forms: DataFrame) -> DataFrame:
    """``secondary_type, type_count`` over rows that have a secondary type."""
    typed = forms.select(F.col("type2").alias("secondary_type"))
    return count_by(typed, ["secondary_type"], counted="secondary_type", alias="type_count",
                    where=F.col("secondary_type").isNotNull())


def variation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form rows per variant label, most common first."""
    return variation_counts_of(read_forms(spark, tables_dir))


def most_variations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant rows per entity, entities with most variants first."""
    return most_variations_of(read_forms(spark, tables_dir))


def primary_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form rows per primary type, variants included, most first."""
    return primary_type_counts_of(read_forms(spark, tables_dir))


def secondary_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form rows per secondary type, ignoring rows without one."""
    return secondary_type_counts_of(read_forms(spark, tables_dir))


VARIATION_COUNTS_SQL = """
SELECT count(variation) AS variation_count, variation FROM species_forms
WHERE variation IS NOT NULL GROUP BY variation
ORDER BY variation_count DESC, variation ASC NULLS FIRST
"""

MOST_VARIATIONS_SQL = """
SELECT name, count(variation) AS variation_count FROM species_forms
WHERE variation IS NOT NULL GROUP BY name
ORDER BY variation_count DESC, name ASC NULLS FIRST
"""

PRIMARY_TYPE_COUNTS_SQL = """
SELECT type1 AS primary_type, count(type1) AS type_count FROM species_forms
GROUP BY type1 ORDER BY type_count DESC, primary_type ASC NULLS FIRST
"""

SECONDARY_TYPE_COUNTS_SQL = """
SELECT type2 AS secondary_type, count(type2) AS type_count FROM species_forms
WHERE type2 IS NOT NULL GROUP BY type2 ORDER BY type_count DESC, secondary_type ASC NULLS FIRST
"""


def type_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form rows per (primary, secondary) type pair; NULL is a value in either place."""
    forms = read_forms(spark, tables_dir)
    pairs = forms.select(F.col("type1").alias("primary_type"), F.col("type2").alias("secondary_type"))
    return count_by(pairs, ["primary_type", "secondary_type"], alias="form_count")


TYPE_PAIR_COUNTS_SQL = """
SELECT type1 AS primary_type, type2 AS secondary_type, count(*) AS form_count
FROM species_forms GROUP BY type1, type2
ORDER BY form_count DESC, primary_type ASC NULLS FIRST, secondary_type ASC NULLS FIRST
"""


def rows_per_total_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form rows per total value (the laid-out table's partition key); NULL is one group."""
    forms = read_forms(spark, tables_dir)
    return count_by(forms.select("total"), ["total"], alias="form_rows")


ROWS_PER_TOTAL_PARTITION_SQL = _with_forms("""
SELECT total, count(*) AS form_rows FROM forms GROUP BY total
ORDER BY form_rows DESC, total ASC NULLS FIRST""")


# --- per-entity summaries ----------------------------------------------------

def entity_form_summary_of(forms: DataFrame) -> DataFrame:
    """Per entity: base and variant row counts, distinct labels and best total."""
    return (
        forms.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count_if(is_base()).alias("base_rows"),
            F.count("variation").alias("variant_rows"),
            F.count_distinct("variation").alias("distinct_variations"),
            F.max("total").alias("max_total"),
        )
    )


def entity_form_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, its base and variant row counts, distinct labels and best total."""
    return entity_form_summary_of(read_forms(spark, tables_dir))


ENTITY_FORM_SUMMARY_SQL = _with_forms("""
SELECT name,
       count(*) FILTER (WHERE variation IS NULL) AS base_rows,
       count(variation) AS variant_rows,
       count(DISTINCT variation) AS distinct_variations,
       max(total) AS max_total
FROM forms WHERE name IS NOT NULL GROUP BY name""")


def entities_without_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities with variant rows but no base row; the rankings leave them out."""
    forms = read_forms(spark, tables_dir)
    per_name = (
        forms.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count_if(is_base()).alias("_base"), F.count("variation").alias("variant_rows"))
    )
    return per_name.where((F.col("_base") == 0) & (F.col("variant_rows") > 0)).select("name", "variant_rows")


ENTITIES_WITHOUT_BASE_SQL = """
SELECT name, count(variation) AS variant_rows FROM species_forms
WHERE name IS NOT NULL GROUP BY name
HAVING count(*) FILTER (WHERE variation IS NULL) = 0 AND count(variation) > 0
"""


def variant_gain_over_base_of(forms: DataFrame,
                              hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Each distinct variant ``(name, variation, total)`` against its entity's best base total.

    The base totals are aggregated to one row per entity first, so the join
    has a unique side; a hot entity on the variant side is split off by
    :func:`join_unique`.  ``gain`` is NULL only if the difference leaves the
    32-bit range.
    """
    named = forms.where(F.col("name").isNotNull())
    base = (
        named.where(is_base())
        .groupBy("name")
        .agg(F.max("total").alias("base_total"))
        .where(F.col("base_total").isNotNull())
    )
    variants = (
        named.where(F.col("variation").isNotNull() & F.col("total").isNotNull())
        .select("name", "variation", "total")
        .dropDuplicates()
    )
    joined = join_unique(variants, base, ["name"], "inner", hot_key_rows, detect_on=named)
    return joined.select(
        "name", "variation", "total", "base_total",
        F.try_subtract(F.col("total"), F.col("base_total")).alias("gain"),
    )


def variant_gain_over_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each variant form, how much its total exceeds its entity's base total."""
    return variant_gain_over_base_of(read_forms(spark, tables_dir))


VARIANT_GAIN_OVER_BASE_SQL = _with_forms("""
, base AS (
  SELECT name, max(total) AS base_total FROM forms
  WHERE name IS NOT NULL AND variation IS NULL GROUP BY name HAVING max(total) IS NOT NULL
), variants AS (
  SELECT DISTINCT name, variation, total FROM forms
  WHERE name IS NOT NULL AND variation IS NOT NULL AND total IS NOT NULL
)
SELECT v.name, v.variation, v.total, b.base_total, v.total - b.base_total AS gain
FROM variants v JOIN base b ON v.name = b.name""")


def top_base_per_primary_type_of(forms: DataFrame, k: int = 3) -> DataFrame:
    """Per primary type, the ``k`` best distinct base candidates by total, then name.

    Spark cuts each task's candidates to ``k`` per type before the exchange,
    so a common type never gathers all of its rows in one task.
    """
    candidates = forms.where(
        is_base() & F.col("type1").isNotNull() & F.col("total").isNotNull()
    ).select(F.col("type1").alias("primary_type"), "name", "total")
    top = top_k_per_group(
        candidates, ["primary_type"], [F.desc("total"), F.asc_nulls_first("name")], k
    )
    return top.select("primary_type", "position", "name", "total")


def top_base_per_primary_type(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each primary type, the three strongest base forms by total."""
    return top_base_per_primary_type_of(read_forms(spark, tables_dir), k)


TOP_BASE_PER_PRIMARY_TYPE_SQL = _with_forms("""
, candidates AS (
  SELECT DISTINCT type1 AS primary_type, name, total FROM forms
  WHERE variation IS NULL AND type1 IS NOT NULL AND total IS NOT NULL
), ranked AS (
  SELECT primary_type,
         CAST(row_number() OVER (PARTITION BY primary_type
                                 ORDER BY total DESC, name ASC NULLS FIRST) AS INTEGER) AS position,
         name, total
  FROM candidates
)
SELECT primary_type, position, name, total FROM ranked WHERE position <= 3""")


# --- selections ---------------------------------------------------------------

def forms_by_type_of(forms: DataFrame, type_name: str) -> DataFrame:
    """Rows with ``type_name`` as primary or secondary type; each row once."""
    wanted = F.lit(type_name)
    return forms.where((F.col("type1") == wanted) | (F.col("type2") == wanted)).select(
        "name", "variation", "type1", "type2", "total"
    )


def forms_by_type(spark: SparkSession, tables_dir: str, type_name: str = "Volt") -> DataFrame:
    """Every form that has a given type in either type slot."""
    return forms_by_type_of(read_forms(spark, tables_dir), type_name)


FORMS_BY_TYPE_SQL = _with_forms("""
SELECT name, variation, type1, type2, total FROM forms
WHERE type1 = 'Volt' OR type2 = 'Volt'""")


def forms_by_name_of(forms: DataFrame, name: str) -> DataFrame:
    """Every form of the entity named exactly ``name``."""
    return forms.where(F.col("name") == F.lit(name))


def forms_by_name(spark: SparkSession, tables_dir: str, name: str = "Kazumi") -> DataFrame:
    """Every form of one entity, by exact name."""
    return forms_by_name_of(read_forms(spark, tables_dir), name)


FORMS_BY_NAME_SQL = _with_forms("SELECT * FROM forms WHERE name = 'Kazumi'")


def form_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows whose total is present but not a readable 32-bit integer."""
    raw = read_table(spark, tables_dir, FORMS_TABLE).toDF(*FLAT_COLUMNS)
    return raw.where(F.col("total").isNotNull() & strict_int("total").isNull()).select(
        "name", "variation", F.col("total").alias("raw_total")
    )


FORM_PARSE_FAILURES_SQL = """
SELECT name, variation, total AS raw_total FROM species_forms
WHERE total IS NOT NULL
  AND (NOT regexp_full_match(trim(total), '[+-]?[0-9]+') OR try_cast(trim(total) AS INTEGER) IS NULL)
"""


def duplicate_form_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows that occur more than once, compared as delivered, with their copies."""
    raw = read_table(spark, tables_dir, FORMS_TABLE).toDF(*FLAT_COLUMNS)
    counted = raw.groupBy(*FLAT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


DUPLICATE_FORM_ROWS_SQL = """
SELECT name, variation, type1, type2, total, hp, attack, defense, specialatk, specialdef, speed,
       count(*) AS copies
FROM species_forms
GROUP BY ALL HAVING count(*) >= 2
"""


def elite_base_forms_of(forms: DataFrame, min_total: int = 600) -> DataFrame:
    """Base forms whose total reaches ``min_total``, strongest first.

    The planned "elite" class of the catalog: entities that are strong in
    their base form alone (600 is the classic threshold), ignoring boosted
    variants.
    """
    elite = forms.where(is_base() & (F.col("total") >= F.lit(min_total)))
    return elite.select("name", "type1", "type2", "total").orderBy(
        score_order("total", True), F.asc_nulls_first("name")
    )


def elite_base_forms(spark: SparkSession, tables_dir: str, min_total: int = 600) -> DataFrame:
    """The strongest base (non-variant) forms, at or above an elite total."""
    return elite_base_forms_of(read_forms(spark, tables_dir), min_total)


ELITE_BASE_FORMS_SQL = _with_forms("""
SELECT name, type1, type2, total FROM forms WHERE variation IS NULL AND total >= 600
ORDER BY total DESC NULLS LAST, name ASC NULLS FIRST""")


# --- the standard menu -----------------------------------------------------------

STANDARD_QUERIES: dict[int, Callable[[DataFrame], DataFrame]] = {
    1: lambda forms: base_total_ranking(forms, descending=True),
    2: lambda forms: base_total_ranking(forms, descending=False),
    3: variation_counts_of,
    4: most_variations_of,
    5: primary_type_counts_of,
    6: secondary_type_counts_of,
}
STANDARD_QUERY_NAMES = {
    1: "highest_base_total",
    2: "lowest_base_total",
    3: "variation_counts",
    4: "most_variations",
    5: "primary_type_counts",
    6: "secondary_type_counts",
}


def run_standard_query(forms: DataFrame, choice: int) -> DataFrame:
    """Run standard query number ``choice`` (1 to 6) on conformed rows."""
    if choice not in STANDARD_QUERIES:
        raise ValueError(f"choose a query from 1 to 6, got {choice!r}")
    return STANDARD_QUERIES[choice](forms)


def query_menu_dispatch(spark: SparkSession, tables_dir: str, choice: int = 1) -> DataFrame:
    """Entry point: the standard query chosen by number, 1 to 6."""
    return run_standard_query(read_forms(spark, tables_dir), choice)


# --- approximate answers ---------------------------------------------------------

def approx_distinct_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct entity names (HyperLogLog++, 1% standard error)."""
    return approx_distinct(read_forms(spark, tables_dir), "name", "distinct_names", rsd=0.01)


def approx_top_variations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant labels holding at least 0.75% of variant rows, with their counts.

    Labels with 1% or more are always reported and labels under 0.5% never are.
    """
    variants = read_forms(spark, tables_dir).where(F.col("variation").isNotNull()).select("variation")
    return heavy_hitters(variants, "variation", "est_count", report_share=0.0075, support=0.004)


def approx_base_total_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of base totals per primary type (rank error 0.01%)."""
    forms = read_forms(spark, tables_dir)
    base = forms.where(is_base() & F.col("type1").isNotNull() & F.col("total").isNotNull())
    base = base.select(F.col("type1").alias("primary_type"), "total")
    return approx_percentiles(base, ["primary_type"], "total", [0.5, 0.9], ["p50", "p90"])


# --- further summaries ------------------------------------------------------------

def top_variant_per_entity_of(forms: DataFrame) -> DataFrame:
    """Per entity, its strongest variant form and its gain over the best base total.

    The strongest variant has the highest total, ties broken by label in
    binary order.  ``base_total`` and ``gain`` are NULL for entities without a
    readable base total.  Entities without a variant with a readable total are
    absent.
    """
    # The smallest of these has the highest total, then the first label.
    variant = F.when(F.col("variation").isNotNull() & F.col("total").isNotNull(),
                     F.struct((-F.col("total").cast("long")).alias("below"), "variation"))
    per_name = forms.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.min(variant).alias("best"), F.max(F.when(is_base(), F.col("total"))).alias("base_total"))
    total = (-F.col("best.below")).cast("int")
    return per_name.where(F.col("best").isNotNull()).select(
        "name", "best.variation", total.alias("total"), "base_total", F.try_subtract(total, F.col("base_total")).alias("gain"))


def top_variant_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, its strongest variant form and how far it is above the base total."""
    return top_variant_per_entity_of(read_forms(spark, tables_dir))


TOP_VARIANT_PER_ENTITY_SQL = _with_forms("""
, best AS (
  SELECT name, variation, total FROM (
    SELECT name, variation, total,
           row_number() OVER (PARTITION BY name ORDER BY total DESC, variation ASC) AS rn
    FROM (SELECT DISTINCT name, variation, total FROM forms
          WHERE name IS NOT NULL AND variation IS NOT NULL AND total IS NOT NULL))
  WHERE rn = 1
), base AS (
  SELECT name, max(total) AS base_total FROM forms
  WHERE name IS NOT NULL AND variation IS NULL GROUP BY name
)
SELECT b.name, b.variation, b.total, s.base_total, b.total - s.base_total AS gain
FROM best b LEFT JOIN base s ON s.name = b.name""")


def type_total_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per primary type: base forms with a readable total, and their mean and best total."""
    forms = read_forms(spark, tables_dir)
    base = forms.where(is_base() & F.col("total").isNotNull())
    return base.groupBy(F.col("type1").alias("primary_type")).agg(
        F.count(F.lit(1)).alias("base_forms"),
        F.round(F.avg("total"), 2).alias("mean_total"),
        F.max("total").alias("max_total"),
    ).orderBy(F.desc("mean_total"), F.asc_nulls_first("primary_type"))


TYPE_TOTAL_SUMMARY_SQL = _with_forms("""
SELECT type1 AS primary_type, count(*) AS base_forms, round(avg(total), 2) AS mean_total,
       max(total) AS max_total
FROM forms WHERE variation IS NULL AND total IS NOT NULL
GROUP BY type1 ORDER BY mean_total DESC, primary_type ASC NULLS FIRST""")


# --- comparisons over the whole catalog ---------------------------------------

def unbeaten_base_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base forms that no other base form outclasses across all six stats, each name and stats once."""
    base = read_table(spark, tables_dir, FORMS_TABLE).where(is_base()).select("name", *STAT_COLUMNS)
    return base.distinct().join(unbeaten_vectors(base, STAT_COLUMNS), list(STAT_COLUMNS), "left_semi").select("name", *STAT_COLUMNS)


UNBEATEN_BASE_FORMS_SQL = """
WITH base AS (
  SELECT DISTINCT name, hp, attack, defense, specialatk, specialdef, speed FROM species_forms
  WHERE variation IS NULL AND hp + attack + defense + specialatk + specialdef + speed IS NOT NULL)
SELECT * FROM base a WHERE NOT EXISTS (
  SELECT 1 FROM base b
  WHERE b.hp >= a.hp AND b.attack >= a.attack AND b.defense >= a.defense
    AND b.specialatk >= a.specialatk AND b.specialdef >= a.specialdef AND b.speed >= a.speed
    AND (b.hp > a.hp OR b.attack > a.attack OR b.defense > a.defense
         OR b.specialatk > a.specialatk OR b.specialdef > a.specialdef OR b.speed > a.speed))
"""


def similar_base_forms(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each entity, the ``k`` others whose base forms have the most similar six stats."""
    base = read_table(spark, tables_dir, FORMS_TABLE).where(is_base())
    return nearest_labels(base, "name", STAT_COLUMNS, k).select(
        F.col("label").alias("name"), "position", F.col("near").alias("similar_name"), "difference")


SIMILAR_BASE_FORMS_SQL = """
WITH base AS (
  SELECT DISTINCT name, hp, attack, defense, specialatk, specialdef, speed FROM species_forms
  WHERE variation IS NULL AND name IS NOT NULL AND hp + attack + defense + specialatk + specialdef + speed IS NOT NULL),
apart AS (
  SELECT a.name, b.name AS similar_name,
         min(abs(a.hp - b.hp) + abs(a.attack - b.attack) + abs(a.defense - b.defense) + abs(a.specialatk - b.specialatk)
             + abs(a.specialdef - b.specialdef) + abs(a.speed - b.speed)) AS difference
  FROM base a JOIN base b ON a.name <> b.name GROUP BY ALL)
SELECT name, row_number() OVER (PARTITION BY name ORDER BY difference, similar_name) AS position, similar_name, difference
FROM apart QUALIFY position <= 5
"""

# The levels of the overview and the columns that each one groups by.
OVERVIEW_LEVELS = {
    "all": [], "type": ["type1"], "type_pair": ["type1", "type2"], "label": ["variation"], "type_label": ["type1", "variation"],
}


def entity_counts_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct entities in all, and by type, type pair, variant label, and type with label.

    One pass over the table serves all levels, and names are counted in two
    steps, so a type that most entities have is spread over many tasks.
    """
    columns = ["type1", "type2", "variation"]
    forms = read_table(spark, tables_dir, FORMS_TABLE).where(F.col("name").isNotNull())
    grouped = forms.groupingSets([[F.col(c) for c in level] for level in OVERVIEW_LEVELS.values()], *columns).agg(
        F.grouping_id(*columns).alias("id"), F.count_distinct("name").alias("entities"))
    # A grouping id has a bit for each column that a level leaves out.
    ids = {sum(1 << (2 - i) for i, c in enumerate(columns) if c not in level): name for name, level in OVERVIEW_LEVELS.items()}
    level = F.coalesce(*[F.when(F.col("id") == i, F.lit(name)) for i, name in ids.items()])
    return grouped.where("entities > 0").select(
        level.alias("level"), F.col("type1").alias("primary_type"), F.col("type2").alias("secondary_type"), "variation", "entities")


ENTITY_COUNTS_OVERVIEW_SQL = """
WITH forms AS (SELECT name, type1, type2, variation FROM species_forms WHERE name IS NOT NULL)
SELECT 'all' AS level, NULL::VARCHAR AS primary_type, NULL::VARCHAR AS secondary_type, NULL::VARCHAR AS variation,
       count(DISTINCT name) AS entities FROM forms HAVING count(*) > 0
UNION ALL SELECT 'type', type1, NULL, NULL, count(DISTINCT name) FROM forms GROUP BY type1
UNION ALL SELECT 'type_pair', type1, type2, NULL, count(DISTINCT name) FROM forms GROUP BY type1, type2
UNION ALL SELECT 'label', NULL, NULL, variation, count(DISTINCT name) FROM forms GROUP BY variation
UNION ALL SELECT 'type_label', type1, NULL, variation, count(DISTINCT name) FROM forms GROUP BY type1, variation
"""
