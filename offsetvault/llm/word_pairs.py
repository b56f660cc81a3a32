"""Encode texts with a vocabulary of merged byte pairs, and decode them, by guessing first and checking the guess.

Greedy longest matches propose a word's tokens. They are its encoding exactly if no merge would ever cross the border
between two neighbours, so all borders are tested at once. Only words that fail are merged pair by pair. Each task does
this once for a piece of text between white space, however often the piece comes back.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from offsetvault.llm.text import blocks, prepared

NEVER = np.iinfo(np.int64).max
#: A last letter of a word is a symbol of its own.
LAST = 1 << 12
#: Pieces of up to so many characters are remembered, and so many of them. Longer words are merged one by one.
SHORT, REMEMBERED = 40, 1 << 18


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands in the ascending ``keys``, and whether it does."""
    slot = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return slot, keys[slot] == wanted


class Vocabulary:
    """The merges of a tokenizer file, ready for whole arrays of tokens."""

    def __init__(self, content: bytes):
        described = json.loads(content)
        model, tokenizer = described["model"], Tokenizer.from_str(content.decode())
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.special_text = re.compile("(" + "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        ids, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.ids = ids
        self.texts = {i: t.encode() for t, i in (ids | self.special).items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]

        count = max(self.texts) + 1
        self.left, self.right, self.made = np.full(count, -1), np.full(count, -1), np.full(count, -1)
        pairs = np.array([(ids[a], ids[b]) for a, b in merges]).reshape(-1, 2)
        self.results = np.array([ids[a + b] for a, b in merges], np.int64)
        self.left[self.results], self.right[self.results], self.made[self.results] = pairs[:, 0], pairs[:, 1], np.arange(len(merges))
        if len(np.unique(self.results)) < len(merges) or (self.made[pairs].max(1, initial=-1) >= np.arange(len(merges))).any():
            raise ValueError("each merge must make a token of its own from earlier ones")
        self.ranks = {(a, b): r for r, (a, b) in enumerate(pairs.tolist())}
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]

        # A token may be proposed if merging its own letters gives it back.
        whole = np.ones(count, bool)
        whole[self.results] = self.stays_apart(pairs[:, 0], pairs[:, 1], np.arange(len(merges)))
        for token, a, b in zip(self.results.tolist(), *pairs.T.tolist()):
            whole[token] &= whole[a] & whole[b]
        tree, self.token = {}, [-1]
        for text, token in ids.items():
            if whole[token]:
                node = 0
                for symbol in self.symbols([text.removesuffix(self.suffix)], bool(self.suffix) and text.endswith(self.suffix)).tolist():
                    node = tree.setdefault(node << 13 | symbol, len(self.token))
                    if node == len(self.token):
                        self.token.append(-1)
                self.token[node] = token
        self.token = np.array(self.token)
        self.letters = np.zeros(2 * LAST, np.int64)
        for text, token in ids.items():
            if self.made[token] < 0:
                letter = text.removesuffix(self.suffix) if self.suffix else text
                self.letters[ord(letter) + (LAST if letter != text else 0)] = token
        self.steps = np.array(sorted(tree))
        self.nodes = np.array([tree[s] for s in self.steps.tolist()])

    def symbols(self, words: list[str], closed: bool = True) -> np.ndarray:
        """The words' letters as numbers, one after the other; if ``closed``, last letters are marked."""
        out = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        if closed and self.suffix:
            out[np.cumsum([len(w) for w in words]) - 1] += LAST
        return out

    def stays_apart(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge of a rank below ``limit`` crosses the border between tokens a and b.

        Merges happen in the order of their ranks. Going back in time from the finished tokens, the parts at the border
        are a's last one and b's first one. A merge of the two would have happened if its rank comes before both parts
        were used up by their own tokens; of equal merges the left one happens first.
        """
        a, b = a.copy(), b.copy()
        used_a, used_b = np.full(len(a), limit), np.full(len(a), limit)
        apart, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            slot, known = find(self.pair_keys, x << 32 | y)
            rank = np.where(known, self.pair_ranks[slot], NEVER)
            apart[open_] = ~((rank < used_a[open_]) & (rank <= used_b[open_]) & known)
            open_ = open_[apart[open_] & ((self.made[x] >= 0) | (self.made[y] >= 0))]
            back = self.made[a[open_]] > self.made[b[open_]]  # the part that was made later comes apart
            i, j = open_[back], open_[~back]
            used_a[i], used_b[j] = self.made[a[i]], self.made[b[j]]
            a[i], b[j] = self.right[a[i]], self.left[b[j]]
        return apart

    def proposed(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches: tokens and where they start. No token goes on after a last letter."""
        token, size = np.zeros(len(symbols), np.int64), np.zeros(len(symbols), np.int64)
        at, node, depth = np.arange(len(symbols)), np.zeros(len(symbols), np.int64), 0
        padded = np.append(symbols, np.zeros(1, np.int64))
        while len(at):
            slot, known = find(self.steps, node << 13 | padded[np.minimum(at + depth, len(symbols))])
            at, node, depth = at[known], self.nodes[slot[known]], depth + 1
            whole = self.token[node] >= 0
            token[at[whole]], size[at[whole]] = self.token[node[whole]], depth
        starts, place, sizes = [], 0, size.tolist()
        while place < len(sizes):
            starts.append(place)
            place += sizes[place]
        starts = np.array(starts, np.int64)
        return token[starts], starts

    def merged_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Exact encodings of short words, one merge in every word at a time: all tokens in order, and each one's word."""
        tokens = self.letters[self.symbols(words)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])

        def rank(at: np.ndarray) -> np.ndarray:
            """The ranks of the pairs that start at these places; the last token of a word has none."""
            after = np.minimum(at + 1, len(tokens) - 1)
            slot, known = find(self.pair_keys, tokens[at] << 32 | tokens[after])
            return np.where(known & (owner[at] == owner[after]) & (after > at), self.pair_ranks[slot], NEVER >> 32)

        done, ranks = [], rank(np.arange(len(tokens)))
        while len(tokens):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            least = np.minimum.reduceat(ranks << 32 | np.arange(len(tokens)), first)  # of equal ranks the leftmost
            merging = least >> 32 < NEVER >> 32
            at = least[merging] & 0xFFFFFFFF
            stay = np.repeat(merging, np.diff(np.append(first, len(tokens))))
            done.append((tokens[~stay], owner[~stay]))
            tokens[at] = self.results[least[merging] >> 32]
            stay[at + 1] = False
            at = np.cumsum(stay)[at] - 1
            tokens, owner, ranks = tokens[stay], owner[stay], ranks[stay]
            if len(at):
                changed = np.append(at, at[at > 0] - 1)
                ranks[changed] = rank(changed)
        tokens, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def merged(self, word: str) -> list[int]:
        """A word's exact encoding, for words of any length: the pair of the lowest rank first, of equal ones the leftmost."""
        tokens = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.suffix]]
        before, after = list(range(-1, len(tokens) - 1)), list(range(1, len(tokens) + 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(tokens) and (rank := self.ranks.get((tokens[i], tokens[j]))) is not None:
                heapq.heappush(heap, (rank, i, tokens[i], tokens[j]))

        for i in range(len(tokens) - 1):
            offer(i, i + 1)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j == len(tokens) or tokens[j] != b:
                continue  # one of the two has gone into another token since
            tokens[i], tokens[j] = int(self.results[rank]), -1
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in order, and for each token the number of its word."""
        tokens, starts = self.proposed(self.symbols(words))
        owner = np.searchsorted(np.cumsum([len(w) for w in words]), starts, "right")
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(tokens[inner] << 32 | tokens[inner + 1], return_inverse=True)
        wrong = np.unique(owner[inner[~self.stays_apart(pairs >> 32, pairs & 0xFFFFFFFF)[which]]])
        if len(wrong):
            long = np.array([len(words[w]) > SHORT for w in wrong.tolist()])
            short, of = self.merged_together([words[w] for w in wrong[~long].tolist()]) if not long.all() else (tokens[:0], owner[:0])
            exact = [self.merged(words[w]) for w in wrong[long].tolist()]
            right = np.ones(len(words), bool)
            right[wrong] = False
            right = right[owner]
            tokens = np.concatenate([tokens[right], short, *exact])
            owner = np.concatenate([owner[right], wrong[~long][of], np.repeat(wrong[long], [len(e) for e in exact])])
            order = np.argsort(owner, kind="stable")
            tokens, owner = tokens[order], owner[order]
        return tokens, owner

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Each piece's tokens as little-endian 32-bit numbers."""
        words, cuts, special = [], [0], {}
        for piece in pieces:
            if piece.isascii() and piece.isalpha():
                words.append(piece.lower())
                cuts.append(len(words))
                continue
            for part in self.special_text.split(piece) if self.special_text else [piece]:
                if part in self.special:
                    special[len(words)] = self.special[part]
                    words.append("!")  # holds the place
                elif part:
                    words += [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))]
            cuts.append(len(words))
        if not words:
            return [b""] * len(pieces)
        tokens, owner = self.encode_words(words)
        tokens[np.searchsorted(owner, list(special))] = list(special.values())
        data, ends = tokens.astype("<u4").tobytes(), (4 * np.searchsorted(owner, cuts)).tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:])]


@functools.lru_cache(1)
def vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


def _encoded(content: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, known = vocabulary(content), {}
        for batch in batches:
            for i, j, _, _ in blocks(batch.column("text")):
                split = pc.ascii_split_whitespace(batch.column("text").slice(i, j - i).cast(pa.string()))
                coded = split.flatten().dictionary_encode()
                pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
                new = [p for p in pieces if p not in known]
                found = dict(zip(new, words.encode(new)))
                ids = [known[p] if p in known else found[p] for p in pieces]
                line = list(map(ids.__getitem__, coded.indices.to_numpy().tolist()))
                cuts = np.append(0, np.cumsum(split.value_lengths().to_numpy())).tolist()
                if len(known) > REMEMBERED:
                    known.clear()
                known.update((p, x) for p, x in found.items() if len(p) <= SHORT)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, j - i), pa.array([b"".join(line[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())], ["id", "ids"])

    return encode


def _decoded(content: bytes):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = vocabulary(content).texts
        for batch in batches:
            for i, j, data, offsets in blocks(batch.column("ids")):
                tokens, cuts = list(map(texts.get, data.view("<u4").tolist())), (offsets // 4).tolist()
                decoded = [b" ".join(filter(None, tokens[a:b])) for a, b in zip(cuts, cuts[1:])]
                rows = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("ids"), pa.array(decoded, pa.binary()).cast(pa.string())], ["id", "ids", "decoded"])

    return decode


def tokenizer_content(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's ID and ids: its text's tokens as little-endian 32-bit numbers.

    ``tokenizer_path`` is a tokenizer file with a byte-level pair vocabulary; by default word_bpe_49k.json in the folder
    that TOKENIZER_DIR names. Special tokens get their own IDs wherever their text stands. A null, empty or blank text has
    no tokens. Invalid bytes count as U+FFFD. Rows with equal or null IDs are encoded each on its own.
    """
    prepared(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.make_valid_utf8(text_column), F.lit("")).cast("binary").alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("ids", T.BinaryType())])
    return source.mapInArrow(_encoded(tokenizer_content(tokenizer_path)), schema).withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, tokenizer_path: str | None = None, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``encode_texts`` with decoded: the tokens' texts with spaces between them. Unknown IDs have no text."""
    prepared(encoded.sparkSession)
    source = encoded.select(F.col(id_column).alias("id"), F.coalesce("ids", F.lit(b"")).alias("ids"))
    schema = T.StructType([source.schema["id"], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return source.mapInArrow(_decoded(tokenizer_content(tokenizer_path)), schema).withColumnRenamed("id", id_column)


def word_pair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, with checksums of the tokens and of the text that they decode to."""
    tokens = decode_tokens(encode_texts(spark.read.parquet(f"{folder}/documents.parquet")))
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
