import random
import re

from corpus import frame, odd_texts

from tabulae.llm.notices import NOTICES, PHRASES, find_notices


def found(spark, texts):
    return {r.doc_id: r for r in find_notices(frame(spark, texts)).collect()}


def test_phrases_equal_a_search_word_by_word(spark):
    texts = odd_texts() + ["CC-BY cc by ccc by", "All Rights\n\nReserved. (all rights reserved)", "éall rights reserved", "general public license" * 3]
    texts += ["gnu General/Public License, general public  license"]
    got = found(spark, texts)
    for i, text in enumerate(texts):
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        assert got[i].n_words == len(words)
        for phrase in PHRASES:
            want = phrase.words.split()
            places = [at for at in range(len(words)) if words[at : at + len(want)] == want]
            assert sorted(m.first_word for m in got[i].matches if m.notice == phrase.words) == places


def test_edited_notices_are_found_with_their_span(spark):
    notice = "redistribution and use in source and binary forms"
    texts = [
        f"some words before {notice} and after",
        "words: Redistributon and use in sourse and binary form, here",
        "redistribution of goods and use of other forms",
        "permission is hereby grantd, free off charge " * 2,
    ]
    got = found(spark, texts)
    assert [(m.label, m.first_word, m.edits, m.span) for m in got[0].matches] == [("bsd", 3, 0, notice)]
    assert [(m.label, m.first_word, m.edits) for m in got[1].matches] == [("bsd", 1, 3)]
    assert got[2].matches == []
    assert [(m.label, m.first_word) for m in got[3].matches] == [("mit", 0), ("mit", 7)]


def test_a_misspelt_notice_beside_an_exact_one(spark):
    exact, misspelt = "released under the mit license", "released under the mit licence"
    got = found(spark, [f"{misspelt} {exact} {misspelt}", f"{exact} {misspelt}", f"{exact}{misspelt}"])
    assert [[(m.first_word, m.edits, m.span) for m in got[i].matches] for i in range(3)] == [
        [(0, 1, misspelt), (5, 0, exact), (10, 1, misspelt)],
        [(0, 0, exact), (5, 1, misspelt)],
        [],
    ]


def test_fuzzy_matches_equal_comparing_every_run_of_words(spark):
    rng = random.Random(3)
    notice = next(n for n in NOTICES if n.label == "mpl")
    texts = []
    for _ in range(60):  # made-up misspellings, of up to eight characters
        letters = list(notice.words)
        for _ in range(rng.randrange(9)):
            letters[rng.randrange(len(letters))] = rng.choice("abcxyz")
        texts.append(f"some {''.join(letters)} words")
    got = found(spark, texts)
    for i, text in enumerate(texts):
        words = text.split()
        near = min(distance(" ".join(words[a:b]), notice.words) for a in range(len(words)) for b in range(a + 1, len(words) + 1))
        edits = [m.edits for m in got[i].matches if m.notice == notice.words]
        assert edits == ([near] if near <= notice.edits else []), text


def distance(a, b):
    """Fewest characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_empty_table(spark):
    assert found(spark, []) == {}
