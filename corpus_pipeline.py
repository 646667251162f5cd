"""From raw documents to token ids: the steps that make a training corpus.

Each stage takes the documents that the one before has left, as a saved table, and
returns them with its decisions carried out.  :func:`run` applies all stages to
the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.llm import bpe, mixing, near_copies, perplexity
from tabulae.llm.jobs import domain_labels
from tabulae.llm.repeated_lines import remove_repeated_lines
from tabulae.session import fresh_dir
from tabulae.sources.tables import read_table

# How often the tokens of each domain are wanted, against what is there.
WANTED = {"good": 1.0, "poor": 0.5, "toxic": 0.0}


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_fit_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _only(docs, perplexity.judge(docs).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that stand earlier in the corpus; ``n_chars``, if there, follows the text.

    Those that lose all their words, such as copies of whole documents, are dropped.
    """
    had_words = "_had_words"
    while had_words in docs.columns:
        had_words += "_"
    has_words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    left = remove_repeated_lines(docs.withColumn(had_words, has_words)).filter(has_words | ~F.col(had_words)).drop(had_words)
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(left.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-copies, which share four fifths of their shingles or more."""
    groups = near_copies.group_near_copies(docs, percent=80, n_bands=near_copies.MOST_BANDS)
    return _only(docs, groups.filter("kept"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mixture wanted: all that are most likely good, of the others as many as their rates ask for.

    A document's rate is the chance that it stays, and a hash of its id decides, so the
    same documents stay each time and none is repeated.  Domains are learnt from the
    original documents, since the stages before this one leave few poor texts to learn from.
    """
    given = read_table(spark, sf_dir, "documents")
    rates = mixing.mix(docs, domain_labels(spark, sf_dir), multiples=WANTED, examples=given)
    likeliest = F.array_position("posterior", F.array_max("posterior")) == sorted(WANTED).index("good") + 1
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return _only(docs, rates.filter(likeliest | (draw < F.col("rate"))))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    texts = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    encoded = bpe.encode(texts, ids="token_ids", decoded="decoded")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.col("text")).alias("restored"),
    )


STAGES = [
    ("quality rules", keep_fit_texts),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("mixing", mix_domains),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
