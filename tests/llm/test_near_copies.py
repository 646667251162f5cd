import random

from corpus import frame, odd_texts, prose, words_of

from tabulae.llm.near_copies import group_near_copies


def shingles(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = words_of(low)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in range(len(texts))}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    texts = odd_texts()
    for _ in range(40):
        base = prose(rng, rng.choice([5, 9, 11, 12, 40, 150, 400]))
        for _ in range(rng.randrange(1, 12)):  # copies with changes that end on either side of the threshold
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = "changed"
            copy = copy[rng.choice([0, 0, 1]) :] + prose(rng, rng.choice([0, 1, 2]))
            texts.append(rng.choice([" ", "\n"]).join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
            base = copy if rng.random() < 0.3 else base
    rng.shuffle(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_copies(frame(spark, texts)).collect()}
    assert got == brute_force(texts)


def test_empty_table(spark):
    assert group_near_copies(frame(spark, [])).count() == 0
