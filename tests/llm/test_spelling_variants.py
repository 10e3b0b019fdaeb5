"""Words one edit apart, compared with the distances of all pairs."""

import collections
import random
import re
import zlib

import pytest

from formatbench.llm import spelling_variants

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, word string, n int, size string"


def made_up_texts():
    """Random words of few letters, so that many are close, some accented, some very long."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abÉé", k=rng.randint(4, 8))) for _ in range(900)]
    words += ["ab" * 400, "ab" * 400 + "a", "ab" * 300 + "c" + "ab" * 100]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(60)]
    return [*texts, *texts[:3], " ".join(words[-3:] * 4), None, "", "Straße-łabł", "x" * 5000, "ABABA " * 2000]


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def all_pairs(texts, slips):
    counts = collections.Counter()
    for doc_id, text in enumerate(texts):
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(ASCII_LOWER)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            counts[word if h % slips else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {word: (form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


@pytest.mark.parametrize("group", [None, 5])
def test_variants_match_all_pairs(spark, monkeypatch, group):
    if group:  # so that groups are halved down to single letters
        monkeypatch.setattr(spelling_variants, "GROUP", group)
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, text, "clash", 1, "clash") for k, text in enumerate(texts)], SCHEMA).repartition(3)
    found = {row.word: tuple(row)[1:] for row in spelling_variants.group_variants(docs).collect()}
    expected = all_pairs(texts, 97)
    assert sum(near for *_, near, _ in expected.values()) > 1000 and any(root not in (word, form) for word, (form, root, *_) in expected.items())
    assert found == expected


def test_texts_are_left_alone_without_slips(spark):
    docs = spark.createDataFrame([(None, "color colour " * 3 + "colour " * 3), (None, None)], "doc_id long, text string")
    found = spelling_variants.group_variants(docs, slips=None).collect()
    assert sorted(map(tuple, found)) == [("color", "colour", "colour", 3, 1, 6), ("colour", None, "colour", 6, 1, None)]


def test_empty_table(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], SCHEMA)).count() == 0
