import random

import corpus_pipeline
from corpus import frame

WORDS = "the river runs under an old stone bridge where children gather every summer and sing of ships that never came home again".split()
INSULTS = "grumbleface dunderhead nitwit blockhead".split()  # made up, to stand for toxic words


def prose(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


def test_planted_documents_are_dealt_with_and_clean_ones_stay(spark, tmp_path):
    rng = random.Random(12)
    clean = [" ".join(prose(rng, rng.randrange(60, 150))) for _ in range(300)]
    toxic = [" ".join(w if rng.random() < 0.8 else rng.choice(INSULTS) for w in prose(rng, 80)) for _ in range(80)]
    near = clean[5].split()
    near[30] = "changed"
    block = "\n".join(" ".join(prose(rng, 9)) for _ in range(4))
    blocks = [f"{' '.join(prose(rng, 70))}\n{block}\n{' '.join(prose(rng, 70))}" for _ in range(2)]
    texts = clean + toxic + [clean[7], " ".join(near), "too short", None, "", "again and again " * 50, *blocks]
    short = prose(rng, 54)
    texts += [" ".join(short), " ".join([*short[:27], "changed", *short[28:]])]  # 45 of 55 shingles are shared
    texts += ["\n".join(" ".join(prose(rng, 20)) for _ in range(4))] * 2
    folder = str(tmp_path)
    frame(spark, texts).selectExpr("doc_id", "text", "'en' AS lang", "source", "n_chars").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 300, 2)] + [(i, 0, 1) for i in range(300, 380, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == {*range(300), 386, 387, 388, 390}
    assert all(r.restored and r.n_tokens == len(r.token_ids) > 0 for r in rows.values())
    assert rows[387].n_tokens < 0.9 * rows[386].n_tokens  # without the block of lines that stands earlier


def test_good_documents_outlast_the_mixing_stage(spark, small, tmp_path):
    """Domains are learnt from half the labels, after the stages before, and judged by the other half."""
    source, folder = small.replace("sf0.001", "sf0.01"), str(tmp_path)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    labels.filter("doc_id % 2 = 0").write.parquet(f"{folder}/labels.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        given = docs
        stage(spark, docs, folder).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
        assert docs.columns == given.columns, name
    held_out = given.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    fates = {}
    for row in held_out.collect():
        kind = "toxic" if row.toxic else row.lang if row.quality else "poor"
        fates.setdefault(kind, []).append(row.doc_id in left)
    toxic = fates.pop("toxic")
    fates.pop("poor", None)
    assert len(fates) == 4 and all(sum(kept) >= 0.98 * len(kept) for kept in fates.values())
    assert sum(toxic) < len(toxic) / 2
