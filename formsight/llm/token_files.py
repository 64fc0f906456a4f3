"""Store tokenized documents as Parquet files that can be read selectively.

One row per document, in ascending order of id across and within files: the id,
where its tokens start in the whole corpus, their number, and the tokens as a
list column.  Token ids repeat, so Parquet's dictionary encoding stores them in
as many bits as the vocabulary needs, and the ascending columns are delta
encoded.  Row groups are small and pages carry an index, so a reader that wants
a range of documents, or only their sizes, skips the rest.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsight.llm.segments import SegmentEncoder
from formsight.llm.text import slices
from formsight.session import work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
FILE_TEXT_BYTES = 32 << 20
PARQUET = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "compression": "zstd",
}


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Where a byte-level tokenizer always starts a new word: at white space behind a word, at ASCII punctuation behind a letter.

    White space behind white space stays with it, and so does any behind a
    character that might be white space beyond ASCII.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) & (data < 128)
    visible = (data > 32) & (data < 127)
    punctuation = visible & ~letter & ~((data >= 48) & (data <= 57))
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    starts = np.zeros(len(data), bool)
    starts[1:] = space[1:] & (visible | accented)[:-1] | punctuation[1:] & (letter | accented)[:-1]
    return starts


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str):
    """A function that gives all ids of a text column in order, and each text's bounds in them."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    by_segment = SegmentEncoder(_word_starts, lambda segments: [e.ids for e in tokenizer.encode_batch_fast(segments, add_special_tokens=False)])
    added = [token["content"] for token in json.loads(tokenizer_json).get("added_tokens", [])]

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.fill_null("")
        whole = reduce(pc.or_, [pc.match_substring(texts, a) for a in added], pa.array(np.zeros(len(texts), bool)))
        at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if not len(at):
            return by_segment(texts)
        ids, edges = by_segment(pc.if_else(whole, "", texts))
        # An added token may span several segments.
        found = np.split(ids, edges[1:-1])
        for i in at:
            found[i] = np.array(tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.int32)
        return np.concatenate(found), np.concatenate([[0], np.cumsum([len(f) for f in found])])

    return encode


def _encode(tokenizer_json: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            for part in slices(batch):
                ids, edges = encoder(part.column("text"))
                ids = np.insert(ids, edges[1:], end_id)
                edges = edges + np.arange(len(edges))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_tokens": np.diff(edges),
                    "tokens": pa.ListArray.from_arrays(edges.astype(np.int32), ids),
                })

    return encode


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text with a byte-level tokenizer file, close it with ``end_id``, and write it to ``folder``.

    A NULL or empty text is the end id alone; repeated rows are written each.
    The vocabulary's added tokens, such as ``<|endoftext|>``, keep their own ids
    where a text spells them.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    writer = (
        docs.select("doc_id", "text").repartitionByRange(max(8, size // FILE_TEXT_BYTES), "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_encode(tokenizer_json, end_id), "doc_id long, n_tokens long, tokens array<int>").write
    )
    writer.options(**PARQUET).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_tokens, tokens, file``: the stored documents.  Filters on ``doc_id`` skip row groups and pages."""
    return spark.read.schema("doc_id long, n_tokens long, tokens array<int>").parquet(folder).withColumn("file", F.col("_metadata.file_name"))


def with_starts(documents: DataFrame, folder: str) -> DataFrame:
    """Add ``start``, the number of tokens of all documents before each one, to rows with ``doc_id, n_tokens, file``."""
    # One row per file; the numbers in their names ascend with the ids in them, and may outgrow their padding.
    number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    files = read_tokens(documents.sparkSession, folder).groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = files.select("file", (F.sum("size").over(Window.orderBy(number, "file")) - F.col("size")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0))
    return documents.withColumn("inside", inside - F.col("n_tokens")).join(before, "file").withColumn("start", F.col("before") + F.col("inside")).drop("before", "inside")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        ids, edges = tokens.values.to_numpy(zero_copy_only=False).astype("<u4"), tokens.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_tokens": np.diff(edges).astype(np.int64),
            "ids_crc32": np.array(sums, np.int64), "file": batch.column("file"),
        })


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize and store every document, read the files back, and say where each one's tokens are, with a checksum."""
    folder = work_dir(spark, "tokens")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_tokens(docs, folder, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    sums = read_tokens(spark, folder).mapInArrow(_checksums, "doc_id long, n_tokens long, ids_crc32 long, file string")
    return with_starts(sums, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
