"""Token ids of all documents in the order of their ids, in directly addressable files.

The files are Parquet tables of segments. A segment holds the ids of whole consecutive
documents as one code (see ``token_codes``), with the documents' ids and lengths beside it.
``part`` and ``segment`` give the order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raidscope.llm.token_codes import decode_ids, encode_ids
from raidscope.sources.checkpoint import work_folder
from raidscope.sources.tables import read_table

END_ID = 1
SEGMENT_TOKENS = 1 << 20
_KNOWN_WORDS = 500_000
_MARK = "\x01"


class WordTokens:
    """Ids of texts, with the ids of known pieces between white space remembered.

    Suits tokenizers that drop white space and never join what it separates. Pieces that are
    not met again before ``_KNOWN_WORDS`` others are forgotten, so memory stays bounded.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode_new(self, pieces: list[str]) -> None:
        """Encodes pieces in short lines, as each call has a price; a mark stands between them."""
        mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        lines = [pieces[i : i + 32] for i in range(0, len(pieces), 32)]
        joined = [f" {_MARK} ".join(line) for line in lines]
        for line, found in zip(lines, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.append(np.flatnonzero(ids == mark[0]), len(ids)) if len(mark) == 1 else []
            if len(ends) == len(line):
                own = [ids[begin:end] for begin, end in zip([0, *(ends[:-1] + 1)], ends)]
            else:  # A piece holds the mark itself.
                alone = self.tokenizer.encode_batch_fast(line, add_special_tokens=False)
                own = [np.array(x.ids, "<u4") for x in alone]
            self.recent.update(zip(line, (x.tobytes() for x in own)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        spaced = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ") for t in texts]
        pieces = pc.split_pattern(pa.array(spaced, pa.large_string()), " ")
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.recent) > _KNOWN_WORDS:
            self.recent, self.older = {}, self.recent
        unseen = [p for p in distinct if p not in self.recent]
        self.recent.update((p, self.older[p]) for p in unseen if p in self.older)
        self._encode_new([p for p in unseen if p not in self.older])

        found = [self.recent[p] for p in distinct]
        ids = np.frombuffer(b"".join(found), "<u4")
        lengths = np.array([len(x) // 4 for x in found], np.int64)
        begins = lengths.cumsum() - lengths
        order = coded.indices.to_numpy()
        sizes = lengths[order]
        ends = np.append(0, sizes.cumsum())
        every = ids[np.arange(ends[-1]) + np.repeat(begins[order] - ends[:-1], sizes)]
        return np.split(every, ends[pieces.offsets.to_numpy()[1:-1]])


@cache
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return WordTokens(tokenizer_json)


def _parts(column: list[str], characters: int = 1 << 22) -> Iterator[tuple[int, list[str]]]:
    begin = size = 0
    for i, text in enumerate(column):
        size += len(text)
        if size >= characters:
            yield begin, column[begin : i + 1]
            begin, size = i + 1, 0
    if begin < len(column):
        yield begin, column[begin:]


def write_tokens(
    documents: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID, segment_tokens: int = SEGMENT_TOKENS
) -> None:
    """Write the ids of ``documents`` in ascending ``doc_id`` order (null first) under ``path``.

    ``end_id`` follows every document. A null text counts as empty. Rows that repeat a
    ``doc_id`` follow each other in the order of their texts.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(shared.value)
        part, segment = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        held: list[np.ndarray] = []
        size = 0

        def packed() -> pd.DataFrame:
            row = (part, segment, doc_ids, [len(x) for x in held], size, encode_ids(np.concatenate(held)))
            return pd.DataFrame([row], columns=["part", "segment", "doc_ids", "lengths", "tokens", "code"])

        for batch in batches:
            ids = [None if pd.isna(x) else int(x) for x in batch["doc_id"].astype(object)]
            for begin, texts in _parts(batch["text"].tolist()):
                for i, found in enumerate(tokens.encode(texts), begin):
                    doc_ids.append(ids[i])
                    held.append(np.append(found, np.uint32(end_id)))
                    size += len(held[-1])
                    if size >= segment_tokens:
                        yield packed()
                        doc_ids, held, size, segment = [], [], 0, segment + 1
        if held:
            yield packed()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "part long, segment long, doc_ids array<long>, lengths array<long>, tokens long, code binary"
    ordered.mapInPandas(segments, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files under ``path``.

    ``start`` counts the ids of all documents before it. The checksum covers the document's
    ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = decode_ids(row.code).astype("<u4")
                lengths = np.array(row.lengths, np.int64)
                ends = lengths.cumsum()
                sums = [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends, lengths)]
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(row.doc_ids, "Int64"),
                        "part": row.part,
                        "segment": row.segment,
                        "before": ends - lengths,
                        "n_tokens": lengths,
                        "ids_crc32": sums,
                    }
                )

    files = spark.read.parquet(path)
    sizes = files.select("part", "segment", "tokens")
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("size"))
    # One row for each task that wrote files.
    parts = parts.withColumn("earlier", F.sum("size").over(Window.orderBy("part")) - F.col("size"))
    own = F.sum("tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("tokens")
    begins = sizes.withColumn("own", own).join(parts, "part")
    begins = begins.select("part", "segment", (F.col("earlier") + F.col("own")).alias("begin"))
    schema = "doc_id long, part long, segment long, before long, n_tokens long, ids_crc32 long"
    found = files.select("part", "segment", "doc_ids", "lengths", "code").mapInPandas(documents, schema)
    start = (F.col("begin") + F.col("before")).alias("start")
    return found.join(begins, ["part", "segment"]).select("doc_id", start, "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the token files of the collected documents and reads them back.

    ``tokenizer`` is the path of a tokenizer file, by default ``word_bpe_49k.json`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    file = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = f"{work_folder(spark, 'tokens')}/segments"
    write_tokens(read_table(spark, tables_dir, "documents"), path, file.read_text(encoding="utf-8"))
    return read_tokens(spark, path)
