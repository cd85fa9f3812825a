"""From raw documents to a tokenised training mix.

Toxic documents go, one document of each near-duplicate group stays, passages
that another document has are cut out, sources are mixed to their target weights
and the mix is encoded.  Each stage is written as Parquet and read again, so a
failure costs one stage.

A null text counts as empty: it is not toxic, all texts without a word are one group
of near duplicates, and the mix, which takes words, leaves them out.  Ids may repeat or
be null, an empty table gives an empty result, and all stages but the last keep every
column, whatever its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import byte_bpe, mixing, simhash, substring_dedup, toxicity
from lodestar.llm.queries import labelled_documents, vocabulary
from lodestar.llm.texts import read
from lodestar.session import run_folder


def _carried(docs: DataFrame, *names: str) -> DataFrame:
    """Columns ``names`` beside all columns as one, so that a table may have any others, also some named like a result."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("columns"), *names)


def _with_texts(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The carried columns with the new ``text``; ``n_chars`` is counted anew."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return result.select(*(new.get(c, F.col("columns").getField(c)).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.train(labelled_documents(spark, sf_dir))
    return toxicity.with_toxicity(_carried(docs, "text"), model).filter("predicted = 0").select("columns.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of 4-word shingles are linked by 4 or fewer bits."""
    return simhash.drop_near_duplicates(docs, width=4, radius=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that one with a smaller id has."""
    return _with_texts(substring_dedup.without_repeated_passages(_carried(docs, "doc_id", "text")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; where a quota ends, a document's first words only."""
    return _with_texts(mixing.write_out(mixing.mix_sources(_carried(docs, "doc_id", "text", "source"))), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the same text."""
    rows = byte_bpe.with_tokens(docs.select("doc_id", "lang", "source", "text"), vocabulary(), check=True)
    return rows.drop("text", "decoded_sha256")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; intermediate tables go to the shared checkpoint folder."""
    folder = run_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
