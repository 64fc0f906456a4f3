"""What a stats delivery is worth and what it changes: trusted rows, field by field, and in the ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.functions.values import FLAT_COLUMNS, strict_int
from formsight.operators.joins import DEFAULT_HOT_KEY_ROWS, join_unique
from formsight.operators.ranking import running_total
from formsight.plans.tables import CONFORMED_FORMS_SQL, CONFORMED_RELOAD_SQL, merge_delivery
from formsight.session import work_dir
from formsight.sources.tables import conform_forms, read_forms, read_table, save_table

FIELDS = [c for c in FLAT_COLUMNS if c not in ("name", "variation")]


def field_changes(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """``name, variation, field, old_values, new_values`` where a form's distinct values differ between two tables.

    A form is a name and a variation, NULL equal to NULL; only forms in both
    tables are compared.  A form may have several rows, so each field has a set
    of values on either side, sorted as text with NULL first.
    """
    form = ["name", "variation"]

    def values(rows: DataFrame, old: bool) -> DataFrame:
        fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in FIELDS])
        return rows.select(*form, F.inline(fields)).withColumns({"old": F.lit(old), "new": F.lit(not old)})

    # One row per value first, so a form with very many rows is reduced inside each task.
    sides = values(stored, True).unionByName(values(delivery, False)).groupBy(*form, "field", "value").agg(F.max("old").alias("old"), F.max("new").alias("new"))

    def listed(side: str):
        # In a struct, so that a NULL value is collected too.
        return F.transform(F.sort_array(F.collect_list(F.when(F.col(side), F.struct("value")))), lambda v: v["value"]).alias(f"{side}_values")

    compared = sides.groupBy(*form, "field").agg(listed("old"), listed("new"), F.bool_or(F.col("old") != F.col("new")).alias("differs"))
    return compared.where("differs and size(old_values) > 0 and size(new_values) > 0").drop("differs")


def form_delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that the later delivery changes on forms already stored, with old and new values."""
    return field_changes(read_forms(spark, tables_dir), read_forms(spark, tables_dir, "form_reload"))


_FIELD_VALUES_SQL = "SELECT name, variation, unnest([{names}]) AS field, unnest([{values}]) AS value FROM ({rows})"


def _field_values_sql(rows: str) -> str:
    return _FIELD_VALUES_SQL.format(rows=rows, names=", ".join(f"'{c}'" for c in FIELDS), values=", ".join(f"{c}::VARCHAR" for c in FIELDS))


FORM_DELIVERY_CHANGES_SQL = f"""
WITH old AS (SELECT name, variation, field, list_sort(list(DISTINCT coalesce('=' || value, ''))) AS found FROM ({_field_values_sql(CONFORMED_FORMS_SQL)}) GROUP BY ALL),
new AS (SELECT name, variation, field, list_sort(list(DISTINCT coalesce('=' || value, ''))) AS found FROM ({_field_values_sql(CONFORMED_RELOAD_SQL)}) GROUP BY ALL)
SELECT o.name, o.variation, o.field,
       list_transform(o.found, lambda v: CASE WHEN v <> '' THEN v[2:] END) AS old_values,
       list_transform(n.found, lambda v: CASE WHEN v <> '' THEN v[2:] END) AS new_values
FROM old o JOIN new n ON o.name IS NOT DISTINCT FROM n.name AND o.variation IS NOT DISTINCT FROM n.variation AND o.field = n.field
WHERE o.found <> n.found
"""


def base_positions(forms: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """``name, score, position, share`` of each entity with a readable base total.

    ``score`` is its best; ``position`` is 1 plus the entities with a higher
    one, and ``share`` that of the entities with at least the same.  Only the
    number of entities at each score is ranked, not the entities.
    """
    scored = forms.where("variation is null and name is not null").groupBy("name").agg(F.max("total").alias("score")).where("score is not null")
    counts = scored.groupBy("score").agg(F.count(F.lit(1)).alias("n")).withColumn("down", -F.col("score").cast("long"))
    reached = running_total(counts, ["down"], "n", "reached")
    entities = reached.agg(F.max("reached")).first()[0]
    places = reached.select("score", (F.col("reached") - F.col("n") + 1).alias("position"), (F.col("reached") / F.lit(entities)).alias("share"))
    return join_unique(scored, places, ["score"], "inner", hot_key_rows).select("name", "score", "position", "share")


def ranking_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's score and position in the base ranking before and after the later delivery."""
    forms = read_forms(spark, tables_dir)
    old = base_positions(forms).select("name", F.col("score").alias("old_score"), F.col("position").alias("old_position"))
    new = base_positions(merge_delivery(forms, read_forms(spark, tables_dir, "form_reload"))).select(
        "name", F.col("score").alias("new_score"), F.col("position").alias("new_position"), F.col("share").alias("new_share"))
    return old.join(new, "name", "full")


RANKING_MOVES_SQL = f"""
WITH old AS ({CONFORMED_FORMS_SQL}), new AS ({CONFORMED_RELOAD_SQL}), merged AS (
  SELECT * FROM new UNION ALL
  SELECT * FROM old WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.name IS NOT DISTINCT FROM old.name
                                                           AND new.variation IS NOT DISTINCT FROM old.variation)),
before AS (SELECT name, max(total) AS score FROM old WHERE variation IS NULL AND name IS NOT NULL GROUP BY name HAVING max(total) IS NOT NULL),
later AS (SELECT name, max(total) AS score FROM merged WHERE variation IS NULL AND name IS NOT NULL GROUP BY name HAVING max(total) IS NOT NULL)
SELECT name, b.score AS old_score, b.position AS old_position, l.score AS new_score, l.position AS new_position, l.share AS new_share
FROM (SELECT *, rank() OVER (ORDER BY score DESC) AS position FROM before) b
FULL JOIN (SELECT *, rank() OVER (ORDER BY score DESC) AS position, cume_dist() OVER (ORDER BY score DESC) AS share FROM later) l USING (name)
"""


def judge_forms(delivery: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Each distinct delivered row with its ``status``, the first that applies.

    ``no_name``: the name is NULL.  ``bad_total``: the total is neither NULL
    nor an integer.  ``conflict``: another row of the same form, itself neither
    of these, says something else once both are typed.  ``loaded``: all others.
    """
    delivered = delivery.toDF(*FLAT_COLUMNS)
    bad_total = F.col("total").isNotNull() & strict_int("total").isNull()
    # In an array, so that a NULL variation equals another one.
    form = F.array("name", "variation")
    typed = conform_forms(delivered.where(F.col("name").isNotNull() & ~bad_total)).distinct()
    disputed = typed.groupBy(form.alias("form")).count().where("count > 1").select("form", F.lit(True).alias("disputed"))
    judged = join_unique(delivered.distinct().withColumn("form", form), disputed, ["form"], "left", hot_key_rows,
                         detect_on=delivered.select(form.alias("form")))
    status = F.when(F.col("name").isNull(), "no_name").when(bad_total, "bad_total").when(F.col("disputed"), "conflict").otherwise("loaded")
    return judged.select(*FLAT_COLUMNS, status.alias("status"))


def load_trusted_forms(delivery: DataFrame, folder: str) -> DataFrame:
    """Store a delivery as two tables below ``folder``: ``loaded`` and ``quarantine``; return every judged row.

    ``loaded`` has one typed row per trusted form; ``quarantine`` has all other
    rows as delivered, with their status.  ``judged``, beside them, has both as
    delivered, so the rows are judged once.
    """
    judged = save_table(judge_forms(delivery), f"{folder}/judged")
    trusted = F.col("status") == "loaded"
    save_table(conform_forms(judged.where(trusted).drop("status")).distinct(), f"{folder}/loaded")
    save_table(judged.where(~trusted), f"{folder}/quarantine")
    return judged


def load_forms_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stats delivery with one trusted row per form, all other rows set aside with the reason."""
    return load_trusted_forms(read_table(spark, tables_dir, "species_forms"), work_dir(spark, "trusted-forms"))


LOAD_FORMS_WITH_QUARANTINE_SQL = """
WITH delivered AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+') THEN try_cast(trim(total) AS INTEGER) END AS read_total
  FROM species_forms
), disputed AS (
  SELECT name, variation FROM (
    SELECT DISTINCT * EXCLUDE (total) FROM delivered WHERE name IS NOT NULL AND (total IS NULL OR read_total IS NOT NULL))
  GROUP BY ALL HAVING count(*) > 1
)
SELECT d.* EXCLUDE (read_total),
       CASE WHEN d.name IS NULL THEN 'no_name' WHEN d.total IS NOT NULL AND read_total IS NULL THEN 'bad_total'
            WHEN c.name IS NOT NULL THEN 'conflict' ELSE 'loaded' END AS status
FROM delivered d LEFT JOIN disputed c ON c.name = d.name AND c.variation IS NOT DISTINCT FROM d.variation
"""
