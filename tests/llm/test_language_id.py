"""Language identification: accuracy on the tables with labels taken away, and each kind of evidence on made-up rows."""

import pytest
from pyspark.sql import functions as F

from offsetvault.llm.language_id import document_languages, identify, keep_known_languages, page_languages
from tests.conftest import data_root

# Made-up sentences.
TEXT = {"en": "the people of this town think that the weather is good and the water is cold", "de": "die menschen in dieser stadt denken dass das wetter gut und das wasser kalt ist",
        "fr": "les gens de cette ville pensent que le temps est beau et que l'eau est froide", "es": "la gente de esta ciudad piensa que el tiempo es bueno y que el agua es fría"}


def test_accuracy_without_labels(spark):
    """Half of the declared languages are hidden; the result must name them."""
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").where("lang is not null")
    hidden = docs.withColumn("truth", F.col("lang")).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    found = identify(hidden, F.col("lang"), F.col("source"), F.lit(None).cast("string")).where("doc_id % 2 = 1")
    assert found.select(F.avg((F.col("language") == F.col("truth")).cast("int"))).first()[0] > 0.97


def test_made_up_rows(spark):
    rows = [(i, TEXT[x], x if i % 3 else x.upper() + "-XX", f"{x}.example", x) for i, x in enumerate(list(TEXT) * 30)]
    rows += [(200, TEXT["de"], None, None, "de"), (201, None, "en", "en.example", "und"), (202, "", "en", "en.example", "und"), (203, "漢字仮名交じり文" * 40, None, None, "und"),
             (None, TEXT["fr"], "x-klingon", "fr.example", "fr"), (204, "que", None, "fr.example", "fr"), (204, "que", None, "es.example", "es"), (204, TEXT["en"] * 3000, "en", None, "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, truth string")
    found = identify(df.withColumn("language", F.lit(1)), F.col("lang"), F.col("source"), F.lit("example")).collect()
    assert len(found) == len(rows)
    assert [(r.doc_id, r.truth, r.language) for r in found if r.truth != r.language] == []
    assert all(r.accepted == (r.truth != "und") for r in found)
    kept = keep_known_languages(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in df.collect()} - {r.doc_id for r in kept.collect()} == {201, 202, 203}


@pytest.mark.parametrize("query,table", [(document_languages, "documents"), (page_languages, "pages")])
def test_tables(spark, query, table):
    folder = f"{data_root()}/odd"
    assert query(spark, folder).count() == spark.read.parquet(f"{folder}/{table}.parquet").count()


def test_empty(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert keep_known_languages(df).collect() == []
