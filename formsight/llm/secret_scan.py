"""Find credentials in texts, and tell live ones from examples by who has them.

Assignments to names such as ``token``, access keys and long hexadecimal runs
have forms that patterns recognise, but much of what they find is no secret: keys
from documentation are copied from one project to the next.  A credential in
use stays with its owner.  So the hash of every candidate is counted over the
whole corpus by distinct repositories and owners.  What many owners have is an
example; what few have and looks random is taken for live, and is then reported
wherever else it stands, even without a form that gives it away.

Only hashes are stored and compared, never the values.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.llm.text import slices
from formsight.operators.joins import join_unique
from formsight.session import work_dir

KINDS = ("assign", "access", "hex")
# A value that more owners than this have is an example.
MAX_OWNERS = 2
# Bits of entropy per character from which a value looks random; words and repeated characters stay below.
MIN_ENTROPY = 2.5
# A value held by this many documents or more is joined apart from the others.
HOT_VALUE_ROWS = 100_000

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# A run of the characters that credentials are made of.
_KEY = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
_STOPS = ".=-"


def find_by_form(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of all credentials that their form gives away, kind by kind."""
    found = [("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    return found + [(kind, *m.span(), m[0]) for kind, form in (("access", _ACCESS), ("hex", _HEX)) for m in form.finditer(text)]


def looks_random(value: str) -> bool:
    """Whether a value has letters and digits and few repeated characters."""
    shares = [n / len(value) for n in Counter(value).values()]
    return bool(re.search("[0-9]", value) and re.search("[A-Za-z]", value)) and -sum(p * math.log2(p) for p in shares) >= MIN_ENTROPY


def _other_keys(text: str, spans: list[tuple[str, int, int, str]]) -> Iterator[tuple[None, int, int, str]]:
    """Runs of key characters with a digit that no span touches."""
    taken, i = sorted((s, e) for _, s, e, _ in spans), 0
    for m in _KEY.finditer(text):
        value = m[0].strip(_STOPS)
        start = m.start() + m[0].index(value)
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if len(value) >= 12 and re.search("[0-9]", value) and not (i < len(taken) and taken[i][0] < m.end()):
            yield None, start, start + len(value), value


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.binary()), ("random", pa.bool_())]))
_SCHEMA = "doc_id long, repository string, owner string, spans array<struct<kind string, start long, end long, value binary, random boolean>>"


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: its credentials by form, and other runs of key characters with no kind."""
    for batch in batches:
        for part in slices(batch):
            spans = []
            for text in part.column("text").to_pylist():
                text = text or ""
                found = find_by_form(text)
                spans.append([
                    {"kind": k, "start": s, "end": e, "value": hashlib.blake2b(v.encode(), digest_size=16).digest(), "random": looks_random(v)}
                    for k, s, e, v in (*found, *_other_keys(text, found))
                ])
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "repository", "owner")), pa.array(spans, _SPANS)], ["doc_id", "repository", "owner", "spans"])


def ownership(candidates: DataFrame) -> DataFrame:
    """``value, kind, repositories, owners`` of each value found by its form at least once.

    Distinct places are counted in steps, so a value that stands in most
    documents is never gathered in one task.
    """
    places = candidates.groupBy("value", "owner", "repository").agg(F.min("kind").alias("kind"))
    owners = places.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"), F.min("kind").alias("kind"))
    return (
        owners.groupBy("value").agg(F.min("kind").alias("kind"), F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))
        .where(F.col("kind").isNotNull())
    )


def find_secrets(docs: DataFrame, repository: Column, owner: Column, max_owners: int = MAX_OWNERS) -> DataFrame:
    """``doc_id, forms, found, live``: credentials by form, live ones found elsewhere, and the live ones of both.

    A span has a kind, a start and an exclusive end in characters.
    ``repository`` and ``owner`` say where a document comes from; without an
    owner, the repository counts as one.  NULL and empty texts have no spans;
    repeated rows are returned once each with the same spans, and are one place;
    other columns are ignored.  ``doc_id`` should be unique; spans of
    documents without one are only found by form, and none of them is live.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "credentials")
    place = repository.cast("string")
    sources = docs.select("doc_id", "text", place.alias("repository"), F.coalesce(owner.cast("string"), place).alias("owner"))
    sources.mapInArrow(_candidates, _SCHEMA).write.parquet(folder)
    stored = spark.read.parquet(folder)
    candidates = stored.select("doc_id", "repository", "owner", F.explode("spans").alias("s")).select("doc_id", "repository", "owner", "s.*")
    live = ownership(candidates).where(F.col("owners") <= max_owners).select("value", F.col("kind").alias("known"))
    spans = join_unique(candidates.where("random"), live, ["value"], "inner", HOT_VALUE_ROWS)
    span = F.struct(F.coalesce("kind", "known").alias("kind"), "start", "end")
    per_doc = spans.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("kind").isNull(), span)).alias("found"), F.collect_set(span).alias("live"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    forms = F.transform(F.filter("spans", lambda s: s["kind"].isNotNull()), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return stored.select("doc_id", forms.alias("forms")).join(per_doc, "doc_id", "left").select(
        "doc_id", "forms", F.coalesce("found", none).alias("found"), F.coalesce("live", none).alias("live"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then by kind, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("at"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many credentials of each form every document holds, where they stand, and which look live.

    Each document counts as a repository of the source that owns it.
    """
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"), F.col("doc_id"), F.col("source"))
    return found.select(
        "doc_id",
        *[F.size(F.expr(f"filter(forms, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_listed(F.col("forms")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("forms", "found")).alias("spans"),
        _listed(F.col("live")).alias("live_spans"),
    )
