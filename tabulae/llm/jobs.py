"""Runnable jobs over the corpus tables of one folder.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, applies one operator to a whole table and returns a digest
of its output that two runs, or two systems, can be compared by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.llm import bpe, chat, lexical, mixing, neighbours, perplexity, warc
from tabulae.llm.identifiers import KINDS, find_identifiers
from tabulae.llm.near_copies import group_near_copies
from tabulae.llm.notices import PHRASES, find_notices
from tabulae.llm.repeated_lines import remove_repeated_lines
from tabulae.llm.repeated_text import remove_repeated_passages
from tabulae.session import fresh_dir
from tabulae.sources.tables import read_table


def _sha256(text: Column | str) -> Column:
    return F.sha2(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"), 256)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document keeps once passages standing earlier are removed."""
    stripped = remove_repeated_passages(read_table(spark, folder, "documents"))
    return stripped.select("doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies of each document, and the one kept of each group."""
    return group_near_copies(read_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode(docs, decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join("ids", ",")).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of each document; the score is the share of the best notice left unedited."""
    found = find_notices(read_table(spark, folder, "documents"))
    found = found.withColumn("base", F.filter("matches", lambda m: m["notice"].isin([p.words for p in PHRASES])))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{places}.label"))), ",")

    quality = F.transform("matches", lambda m: 1 - m["edits"] / F.length(m["notice"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        labels("base").alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.array_max(quality), F.lit(0.0)).alias("score"),
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return perplexity.judge(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_perplexity",
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has, before and after repeated ones are removed, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = remove_repeated_lines(docs.withColumn("n_lines", F.size(F.split("text", "\n", -1)).cast("long")))
    return left.select(
        "doc_id",
        "n_lines",
        F.when(F.length("text") > 0, F.size(F.split("text", "\n", -1))).otherwise(0).cast("long").alias("n_kept"),
        _sha256("text").alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def formatted_conversations(events: DataFrame) -> DataFrame:
    """What the formatted text of each logged conversation holds, as read back from it."""
    rendered = chat.render(chat.fold_events(events))
    read = rendered.select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learnt(F.col("segments")).alias("learnt")
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(told).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        _sha256("learnt").alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive of all pages, as read back from it."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    read = warc.read_archives(spark, path)
    sound = F.when(F.col("fault").isNotNull(), F.raise_error(F.col("fault"))).otherwise(F.col("record_type"))
    return read.select(
        warc.page_number("record_id").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        sound.alias("record_type"),
        warc.page_number("refers_to").alias("refers_to"),
    )


# Shares of tokens wanted in a training mixture.
MIXTURE = {"good": 0.95, "poor": 0.05, "toxic": 0.0}


def domain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The domain of each labelled document."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return read_table(spark, folder, "labels").select("doc_id", domain.alias("domain"))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior over the domains and rate of each document in the training mixture."""
    rates = mixing.mix(read_table(spark, folder, "documents"), domain_labels(spark, folder), weights=MIXTURE)
    posteriors = [F.round(F.col("posterior")[i], 6).alias(f"p_{d}") for i, d in enumerate(sorted(MIXTURE))]
    return rates.select("doc_id", "n_tokens", *posteriors, F.round("rate", 6).alias("rate"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers of each document as they are written, counted and digested, and the places of all, disguised ones too."""
    found = find_identifiers(read_table(spark, folder, "documents")).withColumn("plain", F.filter("spans", lambda s: ~s["disguised"]))

    def places(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain.kind", lambda k: k == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), _sha256(places("plain")).alias("base_sha256"), places("spans").alias("spans"))
