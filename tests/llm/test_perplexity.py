import random
from collections import Counter
from itertools import pairwise

import numpy as np
from corpus import frame, odd_texts, prose, words_of

from tabulae.llm import perplexity


def measures(text):
    words, text = words_of(text), text or ""
    seen, again = {}, set()
    for at in range(len(words) - 7):
        window = tuple(words[at : at + 8])
        if window in seen:
            again.update(range(at, at + 8), range(seen[window], seen[window] + 8))
        seen.setdefault(window, at)
    lines = [line for line in text.split("\n") if words_of(line)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again)


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(4)
    texts = odd_texts()
    for _ in range(60):
        words = prose(rng, rng.randrange(80), 6)
        texts.append("".join(w + rng.choice([" ", "\n", "  ", "# ", "<|"]) for w in words))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in perplexity.judge(frame(spark, texts)).collect():
        want = measures(texts[row.doc_id])
        assert tuple(row[n] for n in names) == want, texts[row.doc_id]
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row.kept and row.base_failed)


def test_probabilities_of_each_context_sum_to_one():
    rng = np.random.default_rng(0)
    gram = np.unique(rng.zipf(1.2, 9_000) % perplexity._GRAMS)
    model = perplexity.Model.of_counts(np.full(len(gram), 3), gram, rng.zipf(1.5, len(gram)))
    whole = np.exp(model.table(3).astype(float)).reshape(-1, perplexity.CLASSES).sum(axis=1)
    assert np.allclose(whole, 1, atol=1e-3)


def test_garbled_texts_are_rejected_and_prose_is_kept(spark):
    rng = random.Random(6)
    words = ["the", "river", "runs", "under", "an", "old", "stone", "bridge", "where", "children", "gather", "every", "summer", "and", "sing"]
    good = [" ".join(rng.choice(words) for _ in range(rng.randrange(40, 200))) for _ in range(200)]
    # Made-up junk: random letters and signs.
    junk = [" ".join("".join(rng.choice("xqzjkvw#$%7349") for _ in range(6)) for _ in range(60)) for _ in range(10)]
    kept = {r.doc_id for r in perplexity.judge(frame(spark, good + junk).drop("lang").selectExpr("*", "'en' AS lang")).filter("kept").collect()}
    assert kept == set(range(200))


def test_shuffled_words_and_lists_are_rejected_and_sentences_are_kept(spark):
    rng = random.Random(8)
    phrases = [prose(rng, 8, 3_000) for _ in range(150)]
    good = [[w for _ in range(12) for w in rng.choice(phrases)] for _ in range(300)]
    # Made-up junk: the same words in any order, and words that signs are stuck to.
    shuffled = [rng.sample(text, len(text)) for text in good[:10]]
    marked = [[w + rng.choice(["%%%", "&&&", "$$$"]) + str(rng.randrange(99)) for w in text] for text in good[10:20]]
    texts = [" ".join(text) for text in good + shuffled + marked]
    rows = perplexity.judge(frame(spark, texts).drop("lang").selectExpr("*", "'en' AS lang")).filter("not base_failed").collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert len(rows) > 200 and kept == {r.doc_id for r in rows if r.doc_id < 300}
    assert {*range(300, 320)} & {r.doc_id for r in rows}


def test_log_counts_equal_a_plain_count(spark):
    rng = random.Random(9)
    texts = [" ".join(prose(rng, rng.randrange(60), 30)) for _ in range(80)]
    words = [words_of(t) for t in texts]
    ones, twos = Counter(w for t in words for w in t), Counter(p for t in words for p in pairwise(t))
    docs = frame(spark, texts).selectExpr("doc_id", "text", "1 AS language")
    rows = {r.doc_id: r for r in perplexity.count_words(docs).collect()}
    assert set(rows) == {i for i, t in enumerate(words) if t}
    for i, row in rows.items():
        assert np.isclose(row.words, sum(np.log(ones[w]) for w in words[i]))
        assert np.isclose(row.pairs, sum(np.log(twos[p] - perplexity.DISCOUNT) for p in pairwise(words[i])))


def test_packed_words_are_short_and_come_back_whole():
    rng = np.random.default_rng(3)
    # Made up for the test: half the entries are words of one text, the others are in many texts.
    keys = np.concatenate((rng.integers(1 << 32, size=20_000), np.repeat(rng.integers(1 << 32, size=100), 200)))
    entries = np.zeros(len(keys), dtype=perplexity._ENTRY)
    entries["key"], entries["n"], entries["pair"] = keys, rng.geometric(0.8, len(keys)), keys % 2
    entries["text"] = rng.integers(5_000, size=len(keys))
    entries = np.sort(entries, order=["key", "text"])
    packed = perplexity._pack(entries.copy())
    assert np.array_equal(perplexity._unpack(packed, len(entries)), entries)
    assert len(b"".join(packed)) < 2.9 * len(entries)
    assert len(perplexity._unpack(perplexity._pack(entries[:1].copy()), 1)) == 1


def test_empty_table(spark):
    assert perplexity.judge(frame(spark, [])).count() == 0
