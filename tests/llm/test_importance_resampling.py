"""Documents drawn by importance weights, compared with a plain computation over whole texts."""

import hashlib
import math
import random
import re
import zlib

import pytest

from formatbench.llm import importance_resampling

SCHEMA = "doc_id long, text string, score string, row int, n int"


def made_up_texts():
    """Texts of repeated and new lines, with odd ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcÀ9Z", k=rng.randint(1, 5))) for _ in range(200)]
    write = lambda n: " ".join(rng.choices(words, k=n))
    shared = [write(rng.randint(0, 9)) for _ in range(12)]
    texts = ["\n".join(rng.choice(shared) if rng.random() < 0.5 else write(rng.randint(1, 12)) for _ in range(rng.randint(1, 9))) for _ in range(150)]
    return [*texts, *texts[:5], None, "", "\n\n", "one", "a\nb\n\nc d\ne\n" * 9, "x-y_z " * 900, "　" * 30]


def tokens(text):
    folded = re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def plain(texts, target, percent, width):
    def buckets(text):
        words = tokens(text)
        runs = [words[k : k + size] for size in range(1, width + 1) for k in range(len(words) - size + 1)]
        return [zlib.crc32(" ".join(run).encode()) % 10_000 for run in runs]

    found = [buckets(text) for text in texts]
    s, t = [0] * 10_000, [0] * 10_000
    for counts, lists in ((s, found), (t, map(buckets, target))):
        for bucket in (bucket for one in lists for bucket in one):
            counts[bucket] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, (text, one) in enumerate(zip(texts, found)):
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket] for bucket in one) // len(one) if one else 0
        rows.append((doc_id, len(one), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = sorted((row for row, text in zip(rows, texts) if len(tokens(text)) >= 20), key=lambda row: (-row[3], row[0]))
    ranks = {row[0]: k + 1 for k, row in enumerate(long[: percent * len(long) // 100])}
    return [(*row, ranks.get(row[0])) for row in rows]


@pytest.mark.parametrize(("width", "percent"), [(1, 10), (2, 10), (4, 100)])
def test_draws_match_plain_counts(spark, width, percent):
    texts = made_up_texts()
    target = [*texts[20:30], None, "", "a b c\nd e"]
    docs = spark.createDataFrame([(k, text, "clash", 1, 2) for k, text in enumerate(texts)], SCHEMA).repartition(3)
    wanted = spark.createDataFrame([(text, 3) for text in target], "text string, n int")
    found = importance_resampling.resample(docs, wanted, percent=percent, width=width).collect()
    assert sorted(map(tuple, found), key=lambda row: row[0]) == plain(texts, target, percent, width)


def test_repeated_rows_and_rows_without_id(spark):
    docs = spark.createDataFrame([(7, "a " * 30), (7, "a " * 30), (None, "b " * 30), (None, None)], "doc_id long, text string")
    found = importance_resampling.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(row["rank"] for row in found if row["rank"]) == [1, 2, 3]
    assert len({(row.weight, row.score) for row in found if row.doc_id == 7}) == 1


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert importance_resampling.resample(nothing, nothing).count() == 0
