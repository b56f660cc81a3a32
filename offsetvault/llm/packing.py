"""Pack documents into training sequences of bounded length, in their order.

The documents of a run are one line of tokens. Dynamic programming chooses where to cut it: at the end of a document or,
for a penalty, of a sentence or between them. It minimises padding plus penalties; a monotone queue holds the cuts from
which a sequence can still reach the next one, so that each possible cut is looked at once.
"""

from __future__ import annotations

import base64
import functools
import json
import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offsetvault.llm.text import as_bytes, blocks, prepared

#: How the vocabulary's texts are split before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(1)
def vocabulary(ranks: bytes, special: tuple[tuple[str, int], ...] = ()) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file's content and of ``special`` tokens, and for each ID whether a sentence can end after it."""
    tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    ends = np.zeros(max(tokens.values()) + 2, bool)
    ends[[i for t, i in tokens.items() if t.endswith((b".", b"!", b"?", b"\n"))]] = True
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens=dict(special)), ends


def best_cuts(at: np.ndarray, penalty: np.ndarray, size: int) -> np.ndarray:
    """The ends of the sequences. at: ascending possible cuts without 0, the last one the end; no gap is over ``size``."""
    # costs[i]: padding and penalties up to cut i. A sequence from i to j is padded by size - (j - i).
    places, extra = [0, *at.tolist()], [0, *penalty.tolist()]
    before = [0] * len(places)
    queue = deque([(0, 0, 0)])  # (cost + place, place, cut), ascending in both
    for j in range(1, len(places)):
        place = places[j]
        while queue[0][1] < place - size:
            queue.popleft()
        least, _, before[j] = queue[0]
        total = least + size + extra[j]  # cost of j plus its place
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, place, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = before[j]
    return np.array(cuts[::-1], np.int64)


def _packed(ranks: bytes, special: tuple[tuple[str, int], ...], size: int, separator: int, sentence: int, inner: int, grid: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, ends = vocabulary(ranks, special)
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for i, j, _, _ in blocks(batch.column("text")):
                texts = batch.column("text").slice(i, j - i).to_pylist()
                ids = [np.append(encoding.encode_to_numpy(t.decode("utf-8", "replace"), allowed_special="all"), separator).astype("<u4") for t in texts]
                lengths = np.array([len(x) for x in ids], np.int64)
                stops = np.cumsum(lengths)
                line = np.concatenate(ids)
                # Possible cuts with their penalties; of several at one place the lowest counts.
                penalty = np.full(len(line), -1, np.int64)
                penalty[grid - 1 :: grid] = inner
                penalty[ends[np.minimum(line, len(ends) - 1)]] = sentence
                penalty[stops - 1] = 0
                at = np.flatnonzero(penalty >= 0)
                cuts = best_cuts(at + 1, penalty[at], size)
                edges = np.union1d(stops, cuts)
                starts = np.append(0, edges[:-1])
                document, window = np.searchsorted(stops, starts, "right"), np.searchsorted(cuts, starts, "right")
                data = line.tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(i, j - i).take(pa.array(document)), pa.array(starts - (stops - lengths)[document]), pa.array(edges - starts),
                    pa.array([data[4 * a : 4 * b] for a, b in zip(starts, edges)], pa.binary()), pa.array(lengths[document]),
                    pa.array(sequence + window), pa.array(starts - np.append(0, cuts)[window])],
                    ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                sequence += len(cuts)

    return pack


def pack_documents(docs: DataFrame, ranks_path: str | None = None, id_column: str = "doc_id", text_column: str = "text", size: int = 1024,
                   separator: int = 0, sentence_penalty: int = 2, inner_penalty: int = 48, grid: int = 16) -> DataFrame:
    """The pieces of documents that make up the sequences, one row each.

    Columns: the ID; start, how many of the document's tokens come before; length; ids, the tokens as little-endian
    32-bit numbers; doc_tokens; sequence_id; offset, the place in the sequence. A document is its text's tokens and then
    ``separator``; a null text counts as empty. A sequence has at most ``size`` tokens. Cuts inside a document cost as
    much as so many tokens of padding: ``sentence_penalty`` at the end of a sentence, ``inner_penalty`` at every
    ``grid``-th token elsewhere. So a sentence is cut only where ending the sequence before it would waste more than that. Rows with equal or null IDs are documents of their own.

    ``ranks_path`` is a file of byte-level BPE ranks; by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    The added tokens of the .json file with the same name beside it have their own IDs wherever their text stands; without that
    file nothing is packed, as such texts would silently get other IDs.
    """
    prepared(docs.sparkSession)
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as f:
        special = tuple((t["content"], t["id"]) for t in json.load(f)["added_tokens"])
    source = docs.select(F.col(id_column).alias("id"), as_bytes(text_column).alias("text"))
    long = T.LongType()
    schema = T.StructType([source.schema["id"], *(T.StructField(n, T.BinaryType() if n == "ids" else long) for n in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset"))])
    return source.mapInArrow(_packed(ranks, special, size, separator, sentence_penalty, inner_penalty, grid), schema).withColumnRenamed("id", id_column)


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its tokens."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
