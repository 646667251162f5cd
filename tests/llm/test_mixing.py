import random

from corpus import frame, odd_texts

from tabulae.llm import mixing

WORDS = {
    "sea": "wave tide harbour sail anchor gull salt reef".split(),
    "law": "court judge appeal statute clause plea verdict bail".split(),
}


def corpus(spark, n=600):
    rng = random.Random(9)
    domains = [rng.choice(["sea", "law"]) for _ in range(n)]
    common = [f"c{k}" for k in range(50)]
    texts = [" ".join(rng.choice(WORDS[d] if rng.random() < 0.3 else common) for _ in range(rng.randrange(20, 80))) for d in domains]
    labels = spark.createDataFrame([(i, d) for i, d in enumerate(domains) if i < n // 3] + [(1, None), (None, "sea"), (2, "other")], "doc_id long, domain string")
    return frame(spark, texts), labels, domains


def test_unlabelled_documents_are_told_apart(spark):
    docs, labels, domains = corpus(spark)
    rows = mixing.domain_posteriors(docs, labels, ["law", "sea"]).collect()
    held_out = [(domains[r.doc_id], r.posterior) for r in rows if r.doc_id >= 200]
    right = sum((p[0] > p[1]) == (d == "law") for d, p in held_out)
    assert right >= 0.97 * len(held_out)
    assert all(abs(sum(r.posterior) - 1) < 1e-9 for r in rows)


def test_expected_tokens_match_the_targets(spark):
    docs, labels, _ = corpus(spark)
    rows = mixing.mix(docs, labels, weights={"sea": 3.0, "law": 1.0}).collect()
    whole = sum(r.n_tokens for r in rows)
    for k, share in enumerate((0.25, 0.75)):  # domains in alphabetical order
        assert abs(sum(r.rate * r.n_tokens * r.posterior[k] for r in rows) - share * whole) < 0.01 * whole
    assert min(r.rate for r in rows) >= 0


def test_odd_texts_no_labels_and_no_rows(spark):
    _, labels, _ = corpus(spark, 30)
    texts = odd_texts()
    rows = mixing.mix(frame(spark, texts), labels, multiples={"sea": 1.0, "law": 1.0}).collect()
    assert len(rows) == len(texts) and all(r.rate is not None for r in rows)
    assert mixing.mix(frame(spark, ["a", None]), labels.limit(0), multiples={"sea": 1.0, "law": 0.0}).count() == 2
    assert mixing.mix(frame(spark, []), labels, weights={"sea": 1.0, "law": 1.0}).count() == 0
