"""Tell the language of texts by fusing evidence in Bayes' rule.

P(language | text, declared, host) is proportional to P(text | language) P(declared | language) P(language | host). The
first factor comes from letter trigrams counted by declared language. The others come from grouped sums of what the texts
alone say: how often each language is declared as which, and what a host publishes. A host with few texts leans on its
address suffix, and a suffix with few on all texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetvault.llm.text import as_bytes, blocks, free_name, prepared, stored

LANGUAGES = ("de", "en", "es", "fr")
UNKNOWN = "und"
CELLS = 1 << 16
_LOWER = np.arange(256, dtype=np.int64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER[:0x30] = _LOWER[0x3A:0x41] = _LOWER[0x5B:0x61] = 32  # marks and white space alike


def _trigrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, cell of each three bytes, rows)."""
    for i, j, data, offsets in blocks(texts):
        data, rows = _LOWER[data], np.repeat(np.arange(j - i, dtype=np.int32), np.diff(offsets))
        whole = np.flatnonzero((rows[2:] == rows[:-2]) & ~((data[2:] == 32) & (data[1:-1] == 32))) if len(data) > 2 else np.zeros(0, np.int64)
        yield i, j, (data[whole] * 961 + data[whole + 1] * 31 + data[whole + 2] * 7919) % CELLS, rows[whole]


def _counted(languages: tuple[str, ...]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), CELLS), np.int64)
        for batch in batches:
            labels = np.array([languages.index(x) for x in batch.column("declared").to_pylist()], np.int64)
            for i, _, cells, rows in _trigrams(batch.column("text")):
                counts += np.bincount(cells + labels[i + rows] * CELLS, minlength=counts.size).reshape(counts.shape)
        for k in np.flatnonzero(counts.any(1)):
            yield pa.RecordBatch.from_pydict({"label": pa.array([k], pa.int32()), "counts": [zlib.compress(counts[k].tobytes(), 1)]})

    return count


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for label, counts in zip(*(c.to_pylist() for c in batch.columns)):
            found[label] = found.get(label, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
    for label, counts in found.items():
        yield pa.RecordBatch.from_pydict({"label": pa.array([label], pa.int32()), "counts": [zlib.compress(counts.tobytes(), 1)]})


def text_model(records: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """log P(trigram | language), the unknown language last: there all trigrams are alike. records: text, declared."""
    labelled = records.where(F.col("declared").isin(*languages)).select("text", "declared")
    parts = labelled.mapInArrow(_counted(languages), "label int, counts binary").repartition("label")
    counts = np.zeros((len(languages) + 1, CELLS))
    for row in parts.mapInArrow(_summed, "label int, counts binary").collect():  # a row of fixed size for each language
        counts[row.label] = np.frombuffer(zlib.decompress(row.counts), np.int64)
    return np.log((counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)).astype(np.float32)


def _normal(logs: Column) -> Column:
    """Probabilities that are in proportion to exp(logs)."""
    return F.transform(F.array(F.transform(F.array(F.array_max(logs)), lambda top: F.transform(logs, lambda x: F.exp(x - top)))[0]),
                       lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)))[0]


def identify(docs: DataFrame, declared: Column, host: Column, suffix: Column, text: Column | None = None, languages: tuple[str, ...] = LANGUAGES, most_trigrams: int = 60, host_weight: float = 20.0, least: float = 0.5) -> DataFrame:
    """``docs`` without its text column ``text``, with language, probability and accepted (they replace columns of those names).

    declared: the language that the markup or metadata names; its first two or three letters count. host and suffix: the
    publisher and the group it belongs to, as an address's last label. Each may be null, which says nothing.

    A text's evidence grows up to ``most_trigrams`` trigrams, as more of them only repeat each other. A host's prior has
    the weight of its texts against ``host_weight`` of its suffix's, and that likewise against all texts. The result is
    accepted if its probability is ``least`` or more and the language known. Null and empty texts are not accepted:
    nothing is written in any language. Rows with null or equal IDs are judged each by its own.
    """
    prepared(docs.sparkSession)
    docs = docs.drop("language", "probability", "accepted")
    names = [free_name(docs, x) for x in ("lang_text", "lang_declared", "lang_host", "lang_suffix", "lang_logs")]
    text_name, declared_name, host_name, suffix_name, logs_name = names
    code = F.lower(F.regexp_extract(F.coalesce(declared, F.lit("")), "^[A-Za-z]{2,3}(?![A-Za-z])", 0))
    full = docs.withColumns({text_name: as_bytes("text") if text is None else F.coalesce(text.cast("binary"), F.lit(b"")), declared_name: code, host_name: F.coalesce(host, F.lit("")), suffix_name: F.coalesce(suffix, F.lit(""))}).drop("text")
    model = docs.sparkSession.sparkContext.broadcast(text_model(full.select(F.col(text_name).alias("text"), F.col(declared_name).alias("declared")), languages))  # fixed size
    count = len(languages) + 1

    @F.pandas_udf("array<double>")
    def evidence(texts):
        out = np.zeros((len(texts), count))
        for i, j, cells, rows in _trigrams(pa.array(texts, pa.binary())):
            n = np.bincount(rows, minlength=j - i)
            for k in range(count):
                out[i:j, k] = np.bincount(rows, model.value[k][cells], j - i) / np.maximum(n, 1) * np.minimum(n, most_trigrams)
            out[i:j][n == 0] = np.nan
        return type(texts)(list(out))

    scored = stored(full.withColumn(logs_name, evidence(text_name)).drop(text_name), "language-evidence")
    # What texts alone say, summed by host and by declared language.
    votes = scored.where(~F.isnan(F.col(logs_name)[0])).select(F.col(host_name).alias("host"), F.col(suffix_name).alias("suffix"), F.col(declared_name).alias("declared"), _normal(F.col(logs_name)).alias("p"))
    sums = [F.sum(F.col("p")[k]).alias(f"n{k}") for k in range(count)]
    groups = stored(votes.groupBy("host", "suffix", "declared").agg(*sums), "language-votes")
    again = lambda *keys: groups.groupBy(*keys).agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in range(count)))
    total = [float(x or 0) + 1 for x in again().first()]  # one row
    vector = lambda prefix="n": F.array(*(F.col(f"{prefix}{k}") for k in range(count)))
    size = lambda v: F.aggregate(v, F.lit(0.0), lambda a, b: a + b)
    leaned = lambda own, base: F.zip_with(own, base, lambda n, p: (n + host_weight * p) / (size(own) + host_weight))
    everywhere = F.array(*(F.lit(x / sum(total)) for x in total))
    suffixes = again("suffix").select("suffix", leaned(vector(), everywhere).alias("base"))
    hosts = again("host", "suffix").join(suffixes, "suffix").select(F.col("host").alias("h"), F.col("suffix").alias("s"), leaned(vector(), F.col("base")).alias("prior"))
    hosts = stored(hosts, "language-hosts")  # with an exchange of its own in the join, so a hot host's rows can be split
    # P(declared | language); codes of two or three letters are under 20,000.
    said = again("declared").where("declared != ''").select(F.col("declared").alias("d"), F.array(*((F.col(f"n{k}") + 0.1) / F.lit(total[k] + 1) for k in range(count))).alias("saying"))

    joined = scored.join(hosts, (scored[host_name] == hosts["h"]) & (scored[suffix_name] == hosts["s"]), "left").join(F.broadcast(said), scored[declared_name] == said["d"], "left")
    even = F.array(*(F.lit(1.0) for _ in range(count)))
    logs = F.zip_with(F.zip_with(F.col(logs_name), F.coalesce("prior", everywhere), lambda a, p: a + F.log(p)), F.coalesce("saying", even), lambda a, p: a + F.log(p))
    names = F.array(*(F.lit(x) for x in (*languages, UNKNOWN)))
    best = F.array_max(F.zip_with(_normal(logs), names, lambda p, name: F.struct(p.alias("p"), name.alias("name"))))
    known = ~F.isnan(F.col(logs_name)[0])
    out = joined.select(*(scored[c] for c in scored.columns if c not in (declared_name, host_name, suffix_name, logs_name)), F.when(known, best).alias(logs_name))
    return (out.withColumns({"language": F.coalesce(F.col(logs_name)["name"], F.lit(UNKNOWN)), "probability": F.coalesce(F.col(logs_name)["p"], F.lit(0.0))}).drop(logs_name)
            .withColumn("accepted", (F.col("language") != UNKNOWN) & (F.col("probability") >= least)))


def keep_known_languages(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` (text, lang, source) without those whose language isn't accepted. Rows without an ID stay."""
    name = free_name(docs, "rejected")
    judged = identify(docs.select(F.col(id_column).alias("id"), "text", "lang", "source"), F.col("lang"), F.col("source"), F.lit(None).cast("string"), **options)
    # An ID goes when none of its rows is accepted.
    rejected = stored(judged.groupBy("id").agg(F.max("accepted").alias("any")).where("not any").select(F.col("id").alias(name)), "language-rejected")
    return docs.join(rejected, docs[id_column] == rejected[name], "left_anti")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document from its text, declared language and source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    return identify(docs, F.col("lang"), F.col("source"), F.lit(None).cast("string")).select("doc_id", "lang", "language", "probability", "accepted")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page from its text, markup language, host and address suffix."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1))
    declared = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    return identify(pages, declared, host, F.substring_index(host, ".", -1), text).drop("html")
