import random

from corpus import frame, odd_texts, prose, words_of

from tabulae.llm.repeated_text import WINDOW, remove_repeated_passages


def brute_force(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = words_of(text)
        gone = [False] * len(words)
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at : at + WINDOW])
            if window in seen:
                gone[at : at + WINDOW] = [True] * WINDOW
            seen.add(window)
        out[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    return out


def test_equals_a_scan_of_all_windows(spark):
    rng = random.Random(3)
    passages = [prose(rng, n) for n in (19, 20, 21, 33, 80)]
    texts = odd_texts()
    for _ in range(120):
        parts = [prose(rng, rng.randrange(60)) for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(passages))
        texts.append(" ".join(w for part in parts for w in part))
    texts += [texts[-1], "loop de " * 100, None]
    rng.shuffle(texts)
    rows = remove_repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == brute_force(texts)


def test_empty_table(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0
