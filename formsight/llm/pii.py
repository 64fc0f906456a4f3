"""Find personal data in texts: by its form, and by the words it stands behind.

E-mail addresses, IP addresses, card numbers and phone numbers have forms that
patterns recognise.  Identifiers written in another form are found by
bootstrapping.  The recognised ones are seeds.  The words before a seed are a
lexical pattern ("reach me at"); a pattern is trusted if nearly everything that
follows it, anywhere in the corpus, is known personal data of one kind.  What
else follows trusted patterns becomes known, and may raise further patterns,
until a round raises none.

Only tokens with a digit or an at sign can be identifiers, so the graph of
patterns and instances is small next to the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.llm.text import slices
from formsight.session import ensure_checkpoint_dir, work_dir

KINDS = ("email", "ip", "card", "phone")
# A pattern is trusted with this many different known instances and this share of known ones among its instances.
MIN_INSTANCES = 5
MIN_SHARE = 0.8
# The longest pattern in words; every shorter one is tried beside it.
CONTEXT_WORDS = 2
# A learnt value with this many letters and digits names the same thing wherever it stands; a shorter one,
# such as the 7 of "call me at 7", does so only behind a trusted pattern.
MIN_SPECIFIC = 6

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_EMAIL_AFTER = re.compile(r"[A-Za-z0-9._%+@-]*")
_NOT_EMAIL = re.compile(r"[^A-Za-z0-9._%+@-]")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_SIGN = re.compile(r"[0-9@]")
_SPACE = re.compile(r"[ \t-\r]")
_WORD = re.compile(r"[^ \t-\r]+")
_TRIM = "\"'<>()[]{},;:.!?|"
_OPENING = "\"'<([{"
# Groups of digits that make up one number, and what a token must end in to be the first of them.
_GROUPS = re.compile(r"[0-9]+(?:(?: *[-/()]+ *| +|\.)[0-9]+(?![\w@]))*")
_NOT_NUMBER = re.compile(r"[^0-9()./+-]")
# Text first looked at for the words before an identifier; more, if that does not hold them whole.
_LOOK_BACK = 80


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _back_to(text: str, at: int, stop: int, ends: re.Pattern) -> int:
    """Start of the run that holds ``at``: just behind the last match of ``ends``, not before ``stop``."""
    step = 64
    while True:
        low = max(stop, at - step)
        found = [m.end() for m in ends.finditer(text, low, at)]
        if found or low == stop:
            return found[-1] if found else stop
        step *= 4


def find_by_form(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all personal data that its form gives away, kind by kind."""
    spans = []
    done, at = 0, text.find("@")
    while at >= 0:
        # Addresses cannot leave the run of their characters, so only runs with an at sign are searched.
        start, end = _back_to(text, at, done, _NOT_EMAIL), _EMAIL_AFTER.match(text, at).end()
        spans += [("email", m.start(), m.end()) for m in _EMAIL.finditer(text, start, end)]
        done, at = end, text.find("@", end)
    if not re.search("[0-9]", text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _number_end(text: str, start: int, end: int, stop: int) -> int:
    """Where the number ends whose first groups of digits close the token from ``start`` to ``end``; ``end`` if none do."""
    first = _back_to(text, end, start, _NOT_NUMBER)
    digit = _DIGIT.search(text, first, end)
    if not digit or (first > start and re.match(r"[\w@]", text[first - 1])):
        return end
    return max(end, _GROUPS.match(text, digit.start(), stop).end())


def _other_tokens(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[None, int, int]]:
    """Tokens with a digit or an at sign that no span touches; a number written in several groups is one token."""
    taken = sorted((s, e) for _, s, e in spans)
    at, i = 0, 0
    while found := _SIGN.search(text, at):
        start = _back_to(text, found.start(), at, _SPACE)
        end = space.start() if (space := _SPACE.search(text, found.start())) else len(text)
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        at = end = _number_end(text, start, end, max(end, taken[i][0]) if i < len(taken) else len(text))
        token = text[start:end]
        start, end = end - len(token.lstrip(_TRIM)), start + len(token.rstrip(_TRIM))
        if text[start - 1 : start] == "(" and text.count(")", start, end) > text.count("(", start, end):
            start -= 1
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if start < end and not (i < len(taken) and taken[i][0] < end):
            yield None, start, end


def _contexts(text: str, start: int) -> list[str]:
    """The last word before ``start``, the last two, and so on."""
    step = _LOOK_BACK
    while len(words := _WORD.findall(text[max(0, start - step) : start].rstrip(_OPENING).lower())) <= CONTEXT_WORDS and step < start:
        step *= 4
    return [" ".join(words[-n:]) for n in range(1, min(len(words), CONTEXT_WORDS) + 1)]


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: its spans by form, and everything that may be an identifier with its contexts."""
    for batch in batches:
        for part in slices(batch):
            forms, mentions = [], []
            for text in part.column("text").to_pylist():
                text = text or ""
                spans = find_by_form(text)
                forms.append([{"kind": k, "start": s, "end": e} for k, s, e in spans])
                mentions.append([
                    {"kind": k, "start": s, "end": e, "value": text[s:e], "patterns": _contexts(text, s)}
                    for k, s, e in (*spans, *_other_tokens(text, spans))
                ])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(forms, _FORMS), pa.array(mentions, _MENTIONS)], ["doc_id", "forms", "mentions"])


_SPAN = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_FORMS = pa.list_(pa.struct(_SPAN))
_MENTIONS = pa.list_(pa.struct([*_SPAN, ("value", pa.string()), ("patterns", pa.list_(pa.string()))]))
_SCHEMA = "doc_id long, forms array<struct<kind string, start long, end long>>, mentions array<struct<kind string, start long, end long, value string, patterns array<string>>>"


def _specific(value: Column) -> Column:
    return F.length(F.regexp_replace(value, r"[^\p{L}\p{N}]", "")) >= MIN_SPECIFIC


def _bootstrap(graph: DataFrame, least: int, share: float) -> tuple[DataFrame, DataFrame]:
    """``pattern, kind`` of the trusted patterns, and ``value, learnt`` of the specific values that follow them.

    ``graph`` has each ``pattern, value`` edge once, with the kind known by form.
    """
    unknown = graph.where(F.col("kind").isNull() & _specific(F.col("value")))
    learnt, size = None, 0
    while True:
        # What follows a trusted pattern is known wherever it stands.
        known = graph if learnt is None else graph.join(learnt, "value", "left").select("pattern", "value", F.coalesce("kind", "learnt").alias("kind"))
        counts = known.groupBy("pattern").agg(F.count(F.lit(1)).alias("all"), *[F.count_if(F.col("kind") == k).alias(k) for k in KINDS])
        top = F.greatest(*KINDS)
        kind = F.coalesce(*[F.when(F.col(k) == top, F.lit(k)) for k in KINDS])
        trusted = counts.where((top >= least) & (top >= share * F.col("all"))).select("pattern", kind.alias("kind")).checkpoint()
        # Trusted patterns are never lost, so an equal number means the same ones.
        before, size = size, trusted.count()
        if learnt is not None and size == before:
            return trusted, learnt
        follow = unknown.join(trusted.withColumnRenamed("kind", "learnt"), "pattern").groupBy("value").agg(F.min("learnt").alias("learnt"))
        if learnt is not None:
            # A value keeps the kind it was given first, so a pattern once trusted stays so.
            follow = follow.join(learnt.withColumnRenamed("learnt", "before"), "value", "left").select("value", F.coalesce("before", "learnt").alias("learnt"))
        learnt = follow.checkpoint()


def find_personal_data(docs: DataFrame, least: int = MIN_INSTANCES, share: float = MIN_SHARE) -> DataFrame:
    """``doc_id, forms, found``: spans known by their form, and those found by context.

    The latter stand behind a trusted pattern, or are specific values that do so elsewhere.

    A span has a kind, a start and an exclusive end in characters.  NULL and
    empty texts have none; repeated rows are returned once each with the same
    spans; other columns are ignored.  ``doc_id`` should be unique.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = work_dir(spark, "identifiers")
    docs.select("doc_id", "text").mapInArrow(_mentions, _SCHEMA).write.parquet(folder)
    stored = spark.read.parquet(folder)
    mentions = stored.select("doc_id", F.explode("mentions").alias("m")).select("doc_id", "m.*")
    # Stored, because every round of bootstrapping reads it.
    graph = mentions.select("kind", "value", F.explode("patterns").alias("pattern")).groupBy("pattern", "value").agg(F.max("kind").alias("kind")).checkpoint()
    trusted, learnt = _bootstrap(graph, least, share)
    others = mentions.where("kind is null").drop("kind")
    specific = others.where(_specific(F.col("value"))).join(learnt.withColumnRenamed("learnt", "kind"), "value")
    short = (
        others.where(~_specific(F.col("value"))).withColumn("pattern", F.explode("patterns")).join(trusted, "pattern")
        .groupBy("doc_id", "start", "end").agg(F.max_by("kind", F.length("pattern")).alias("kind"))
    )
    found = (
        specific.select("doc_id", "kind", "start", "end").unionByName(short)
        .groupBy("doc_id").agg(F.collect_set(F.struct("kind", "start", "end")).alias("found"))
    )
    return stored.select("doc_id", "forms").join(found, "doc_id", "left").withColumn("found", F.coalesce("found", F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by kind and then by start, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("at"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; NULL texts stay NULL."""
    spans = find_personal_data(docs).select("doc_id", F.concat("forms", "found").alias("_spans")).where(F.size("_spans") > 0).dropDuplicates(["doc_id"])
    joined = docs.join(spans, "doc_id", "left")
    names, at = docs.columns, docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist(), strict=True):
                out, done = [], 0
                for s in sorted(spans or [], key=lambda s: (s["start"], -s["end"])) if text else []:
                    if s["end"] > done:
                        out += [text[done : max(done, s["start"])], f"<{s['kind']}>" * (s["start"] >= done)]
                        done = s["end"]
                texts.append("".join([*out, text[done:]]) if text is not None else None)
            columns = [batch.column(c) for c in names]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.select(*names, "_spans").mapInArrow(mask, docs.schema)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data of each form every document holds, and where it and what was found by context stand."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        *[F.size(F.expr(f"filter(forms, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_listed(F.col("forms")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("forms", "found")).alias("spans"),
    )
