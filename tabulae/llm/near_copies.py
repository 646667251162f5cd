"""Groups of near-copies by b-bit MinHash.

Every text is its set of word shingles.  ``ROWS`` times ``BANDS`` hash functions give
each set as many minima; sets agree in a minimum with a probability equal to
their similarity.

* *Bands*: texts that agree in all ``ROWS`` minima of a band are candidates.  A
  pair with a similarity of 0.85 misses all bands about three times in a million.
  At 0.8 that takes ``MOST_BANDS``.
* *Signature*: only the lowest bit of each minimum is kept, packed into a few
  long integers.  Unequal minima agree in that bit half the time, so a share
  ``m`` of agreeing bits estimates a similarity of ``2 * m - 1``.  Candidates whose
  estimate lies far below the threshold are set aside without reading texts.
* *Confirmation*: the rest are compared on their full shingle sets.

Equal sets form one class first, so exact copies cost nothing further.  Links are
then sought in three passes, and each skips pairs that are already connected:
every text against the smallest id in any of its buckets; the members of a bucket
against one picked by hash; and last all pairs that are left.  The first two are
linear in the bucket, and join large groups of near-copies, so the last has little
to do though it leaves out no pair.  For the texts left by then, a signature of
``FINE`` bits tells apart those that are alike but not enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulae.llm.components import connected_components
from tabulae.llm.words import find_words, inside_one_text, mix, slices, windows
from tabulae.session import fresh_dir, shared_dir

SHINGLE = 5
ROWS = 8
BANDS = 40
MOST_BANDS = 80
FINE = 2048

_RANDOM = np.random.default_rng(20240229)


def _functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``n`` hash functions combine and multiply a value with."""
    xor, times = (_RANDOM.integers(0, 1 << 32, (n, 1), dtype=np.uint64).astype(np.uint32) for _ in range(2))
    return xor, times | np.uint32(1)


_COARSE_FUNCTIONS, _FINE_FUNCTIONS = _functions(ROWS * BANDS), _functions(FINE)
_COARSE_FUNCTIONS = tuple(map(np.concatenate, zip(_COARSE_FUNCTIONS, _functions(ROWS * (MOST_BANDS - BANDS)), strict=True)))


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = find_words(texts)
    hashes = words.hashes(fold_case=True)
    counts = np.diff(words.first)
    at = inside_one_text(words.first, SHINGLE)
    shingles = windows(hashes, SHINGLE)[at]
    ends = np.cumsum(np.maximum(counts - SHINGLE + 1, 0))
    for i, n in enumerate(counts):
        if n >= SHINGLE:
            yield np.unique(shingles[ends[i] - (n - SHINGLE + 1) : ends[i]])
        else:
            yield windows(hashes[words.first[i] : words.first[i + 1]], n) if n else np.empty(0, np.uint64)


def _minima(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    xor, times = functions
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(xor), 0xFFFFFFFF, dtype=np.uint32)
    for lo in range(0, len(values), 512):
        np.minimum(least, ((values[lo : lo + 512] ^ xor) * times).min(axis=1), out=least)
    return least


def _bits(minima: np.ndarray) -> np.ndarray:
    """The lowest bit of each minimum, packed, once it depends on all others: few shingles have few hashes to draw bits from."""
    spread = ((minima ^ (minima >> 15)) * np.uint32(0x2C1B3C6D)) >> 17
    return np.packbits(spread & 1).view("<i8")


def _sign_finely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in slices(batch.column("text")):
            bits = [_bits(_minima(shingles, _FINE_FUNCTIONS)) for shingles in _shingle_sets(batch.column("text")[lo:hi])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[lo:hi], pa.array(bits, pa.list_(pa.int64()))], ["doc_id", "fine"])


def _sign(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    band_seeds = mix(np.arange(1, n_bands + 1, dtype=np.uint64))
    functions = tuple(f[: ROWS * n_bands] for f in _COARSE_FUNCTIONS)
    for batch in batches:
        for lo, hi in slices(batch.column("text")):
            sizes, contents, bits, bands = [], [], [], []
            for shingles in _shingle_sets(batch.column("text")[lo:hi]):
                sizes.append(len(shingles))
                if not len(shingles):
                    contents.append(None), bits.append(None), bands.append(None)
                    continue
                contents.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                least = _minima(shingles, functions)
                bits.append(_bits(least))
                key = band_seeds
                for column in least.reshape(n_bands, ROWS).T:
                    key = mix(key + column)
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[lo:hi],
                    pa.array(sizes, pa.int64()),
                    pa.array(contents, pa.binary()),
                    pa.array(bits, pa.list_(pa.int64())),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "content", "bits", "bands"],
            )


def _likely(percent: int, bits: str, n: int) -> Column:
    """Whether signatures of ``n`` bits, in ``bits`` with ``_a`` and ``_b``, leave it open that two texts are linked.

    Estimates of a true link lie below the threshold by more than the margin about once in a million.
    """
    apart = reduce(Column.__add__, [F.bit_count(F.col(f"{bits}_a")[i].bitwiseXOR(F.col(f"{bits}_b")[i])) for i in range(n // 64)])
    return 1 - 2 * apart / F.lit(n) >= percent / 100 - 5 * (0.2775 / n) ** 0.5


def _confirmer(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, base = None, None  # rows arrive sorted by a, so its set is made once
        for batch in batches:
            linked = []
            for a, text_a, text_b in zip(*(batch.column(c) for c in ("a", "text_a", "text_b")), strict=True):
                if a != last:
                    last, base = a, next(_shingle_sets(pa.array([text_a.as_py()])))
                other = next(_shingle_sets(pa.array([text_b.as_py()])))
                shared = len(np.intersect1d(base, other, assume_unique=True))
                linked.append(100 * shared >= percent * (len(base) + len(other) - shared))
            yield batch.select(["a", "b"]).append_column("linked", pa.array(linked, pa.bool_()))

    return confirm


def group_near_copies(docs: DataFrame, percent: int = 85, n_bands: int = BANDS) -> DataFrame:
    """The group of near-copies that each document belongs to.

    ``docs`` has a unique, non-null ``doc_id`` and a ``text``; other columns are not
    used.  Texts are compared with A-Z in lower case, as sets of ``SHINGLE``
    consecutive words; a text with fewer words is one shingle.  Documents whose
    sets share ``percent`` of their union or more are linked; linked documents,
    directly or through others, form a group.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the group) and ``kept`` (the
    document with that id).  A null text, or one without words, is linked with none.
    A lower ``percent`` needs more bands: a multiple of 8, up to ``MOST_BANDS``.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter(F.col("doc_id").isNotNull())

    def saved(df: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    signed = saved(
        texts.mapInArrow(lambda batches: _sign(batches, n_bands), "doc_id long, n_shingles long, content binary, bits array<long>, bands array<long>"),
        "signatures",
    )
    classes = signed.filter("content is not null").groupBy("content").agg(F.min("doc_id").alias("class"))
    firsts = signed.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi")
    places = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = places.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    picked = F.min_by("doc_id", F.xxhash64("bucket", "doc_id"))
    members = saved(places.join(buckets.filter("n > 1").select("bucket", "first"), "bucket"), "buckets")
    bits = signed.select("doc_id", "bits")
    likely = _likely(percent, "bits", ROWS * n_bands)

    def confirmed(pairs: DataFrame, tested: DataFrame | None) -> DataFrame:
        """Pairs not tested before, with the outcome of their test."""
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        with_both = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        tests = with_both.select("a", "b", "text_a", "text_b").mapInArrow(_confirmer(percent), "a long, b long, linked boolean")
        return saved(tests, "tests")

    def estimated(pairs: DataFrame) -> DataFrame:
        with_bits = pairs.join(bits.select(F.col("doc_id").alias("a"), F.col("bits").alias("bits_a")), "a").join(
            bits.select(F.col("doc_id").alias("b"), F.col("bits").alias("bits_b")), "b"
        )
        return with_bits.filter(likely).select("a", "b")

    # Pass 1: every text against the smallest id that shares a bucket with it.
    star = members.groupBy(F.col("doc_id").alias("b")).agg(F.min("first").alias("a")).filter("a != b").select("a", "b")
    tested = confirmed(estimated(star), None)
    groups = connected_components(tested.filter("linked").select("a", "b"))

    def open_members() -> DataFrame:
        """Members of the buckets that still hold several groups."""
        known = members.select("bucket", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        known = known.withColumn("group", F.coalesce("component", "doc_id")).drop("component")
        several = known.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), picked.alias("pick"))
        return saved(known.join(several.filter("low != high").drop("low", "high"), "bucket"), "open")

    # Pass 2: against a member picked by hash, which differs from band to band.
    unsettled = open_members()
    picks = unsettled.filter("doc_id = pick").select("bucket", F.col("group").alias("pick_group"))
    across = unsettled.join(picks, "bucket").filter("group != pick_group")
    star = across.select(F.least("doc_id", "pick").alias("a"), F.greatest("doc_id", "pick").alias("b")).distinct()
    tested = tested.union(confirmed(estimated(star), tested))
    groups = connected_components(tested.filter("linked").select("a", "b"))

    # Pass 3: whatever pairs of a bucket are still in different groups.
    rest = open_members().select("bucket", "doc_id", "group")
    fine = texts.join(rest.select("doc_id"), "doc_id", "left_semi").mapInArrow(_sign_finely, "doc_id long, fine array<long>")
    rest = rest.join(signed.select("doc_id", "bits", "bands"), "doc_id").join(saved(fine, "fine-signatures"), "doc_id")
    kept = ("doc_id", "group", "bits", "fine", "bands")
    left, right = (rest.select("bucket", *(F.col(c).alias(f"{c}_{side}") for c in kept)) for side in "ab")
    unequal = (left["bucket"] == right["bucket"]) & (F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("group_a") != F.col("group_b"))
    # Alike texts share many buckets; each pair is made in the first of them alone.
    first_shared = F.get(F.array_intersect("bands_a", "bands_b"), F.lit(0)) == left["bucket"]
    pairs = left.join(right, unequal & likely & _likely(percent, "fine", FINE) & first_shared)
    pairs = pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
    tested = tested.union(confirmed(pairs, tested))
    groups = connected_components(tested.filter("linked").select("a", "b"))

    of_class = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "content", F.coalesce("component", "class").alias("of_class")
    )
    return signed.select("doc_id", "n_shingles", "content").join(of_class, "content", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("of_class", "doc_id").alias("component_id"),
        (F.coalesce("of_class", "doc_id") == F.col("doc_id")).alias("kept"),
    )
