"""The text operators on small made-up documents, compared with plain Python that tries everything."""

import collections
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from formatbench.llm import (
    decontamination,
    hashing,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    suffix_tree_lm,
    token_counts,
    token_files,
)

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, shard string, size long"


def made_up_texts():
    """Texts with exact and near copies, a shared passage, and odd ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    write = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = write(40)
    texts = [write(rng.randint(1, 150)) for _ in range(60)]
    texts += [texts[k] for k in range(10)] + [texts[k].upper() for k in range(5)]
    for k in range(10, 30):
        words = texts[k].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [f"{write(20)}\n{passage}  {write(9)}" for _ in range(15)]
    return [*texts, None, "", " ", "\n\t ", "a", "a b", "a b", "x " * 3000, "|".join(vocabulary), "no\u00a0break", "b\x00\x00" * 60], passage


TEXTS, PASSAGE = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, [None, "en", "de"][k % 3], [None, "s1", "s2"][k * k % 3], "clash", 9) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_near_duplicates_match_all_pairs(docs, nothing):
    sets = []
    for text in TEXTS:
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(near_duplicates.group_near_duplicates(docs))
    assert [(found[k].n_shingles, found[k].component_id, found[k].kept) for k in range(len(sets))] == [(len(s), g, g == k) for k, (s, g) in enumerate(zip(sets, group))]
    assert near_duplicates.group_near_duplicates(nothing).count() == 0


def test_repeated_passages_match_all_strings(docs, nothing):
    seen, found = set(), by_id(repeated_passages.remove_repeats(docs))
    for k, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(x for x, y in zip(data, gone) if not y)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert (found[k].n_removed, found[k].n_spans, bytes(found[k].kept)) == (sum(gone), spans, kept), k
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_a_passage_in_all_texts_is_cut_from_all_but_the_first(spark):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh ", k=400))
    noise = lambda: "".join(rng.choices("abcdefgh ", k=rng.randint(0, 90)))
    texts = [noise() + passage + noise() for _ in range(300)] + ["ab" * 500, "ab" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").orderBy(F.rand(1)).repartition(4)
    found = by_id(repeated_passages.remove_repeats(docs))
    assert found[0].n_removed == 0 and all(found[k].n_removed >= 400 for k in range(1, 300))
    seen = set()
    for k, text in enumerate(texts):
        gone = set()
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(text[i : i + 100])
        assert bytes(found[k].kept).decode() == "".join(c for i, c in enumerate(text) if i not in gone), k


def test_suffixes_are_sorted_with_their_common_lengths():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 2, (400, 100), np.uint8)
    rows[:, :60] = rows[0, :60]
    rows[100:200] = rows[:100]
    order, common = repeated_passages.sort_suffixes(rows)
    strings = [rows[k].tobytes() for k in order]
    assert strings == sorted(strings)
    assert common[1:].tolist() == [len(os.path.commonprefix(pair)) for pair in zip(strings, strings[1:])]


def test_multikey_quicksort_orders_rows_by_all_characters():
    rng = np.random.default_rng(3)
    for n, kinds in ((0, 2), (1, 2), (2, 1), (700, 1), (700, 2), (700, 2**60)):
        rows = rng.integers(0, kinds, (n, 4)).astype(np.uint64) << np.uint64(3)
        order = repeated_passages.multikey_quicksort(rows)
        assert sorted(order.tolist()) == list(range(n))
        assert rows[order].tolist() == sorted(rows.tolist())


def test_benchmark_passages_match_all_windows(spark, docs, nothing):
    items = spark.createDataFrame([(1, PASSAGE), (2, "A, b"), (3, None), (4, "!?"), (5, PASSAGE[:60]), (None, "nowhere")], "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
    windows = collections.defaultdict(set)
    for row in items.collect():
        w = split(row.text)
        for i in range(max(1, len(w) - 9)):
            windows[tuple(w[i : i + 10])].add(str(row.item_id))
    del windows[()]
    found = by_id(decontamination.find_passages(docs, items))
    for k, text in enumerate(TEXTS):
        w, hit, names = split(text), set(), set()
        for window, of in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= of
        assert (found[k].n_words, found[k].n_hit, found[k]["items"]) == (len(w), len(hit), sorted(names)), k
    assert decontamination.find_passages(nothing, items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == len(TEXTS)


def test_near_passages_match_all_windows(spark):
    rng = random.Random(6)
    vocabulary = [f"w{k}" for k in range(60)]
    write = lambda n: rng.choices(vocabulary, [1 / (k + 1) for k in range(60)], k=n)
    passages = [write(n) for n in (1, 2, 7, 8, 9, 10, 11, 14, 14, 14, 30)]
    texts = [write(30) for _ in range(20)]
    for passage in passages * 12:
        changed = passage[rng.choice([0, 0, 1, 2]) :]
        for k in rng.sample(range(len(changed)), min(len(changed), rng.randint(0, 4))):
            changed[k] = "changed"
        texts.append(write(rng.randint(0, 9)) + changed + write(rng.randint(0, 9)))
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(passages)], "item_id long, text string")

    def near(w, item):
        span = min(10, len(item))
        for shift in range(-len(item), len(w)):
            same = [0 <= shift + k < len(w) and w[shift + k] == term for k, term in enumerate(item)]
            if any(sum(same[k : k + span]) >= min(8, span) for k in range(len(item) - span + 1)):
                return True
        return False

    found = by_id(decontamination.find_passages(docs, items))
    assert [found[k].near_items for k in range(len(texts))] == [sum(near(w, item) for item in passages) for w in texts]


def test_quality_figures(docs, nothing):
    found = by_id(quality_rules.judge(docs))
    for k, text in enumerate(TEXTS):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = list(zip(w, w[1:], w[2:]))
        often = collections.Counter(triples)
        repeated = {i + d for i, t in enumerate(triples) if often[t] > 1 for d in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines))), k
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w)) and not (row.base_failed and row.kept)
    assert quality_rules.judge(nothing).count() == 0


def test_shards_are_even_and_gapless(docs, nothing):
    rows = sharding.shard_positions(docs, 4).collect()
    sizes, places = collections.Counter(), collections.defaultdict(list)
    for row in rows:
        assert row["size"] == len((TEXTS[row.doc_id] or "").encode()) + 1
        assert row.text_crc32 == zlib.crc32((TEXTS[row.doc_id] or "").encode())
        sizes[row.shard] += row["size"]
        places[row.shard].append(row.slot)
    assert len(rows) == len(TEXTS) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(sizes.values()) - min(sizes.values()) <= 40
    assert sharding.shard_documents(docs, 4).columns == docs.columns
    assert sharding.shard_positions(nothing, 4).count() == 0


def test_a_rebalance_moves_few_slots(spark):
    sizes = spark.createDataFrame([(k, 100 + k % 7, 1) for k in range(64)], "slot int, bytes long, rows long")
    first = sharding.rebalance(sizes, 4)
    owner = {row.slot: row.shard for row in first.collect()}
    grown = sharding.rebalance(sizes, 5, first).collect()
    assert {row.version for row in grown} == {2} and {row.shard for row in grown} == set(range(5))
    assert sum(owner[row.slot] != row.shard for row in grown) <= 20


def test_mix_meets_its_targets(docs, nothing):
    mixed, sources = mixing.mix(docs.drop("size"), F.array("source"), mixing.word_count(F.col("text")))
    taken = collections.Counter()
    for row in mixed.collect():
        assert row["__size"] == len(words(row.text)) and 0 <= row["__copies"] <= 2
        taken[row.source] += row["__size"] * row["__copies"]
    for row in sources.collect():
        assert abs(taken[row.source] - row.target) <= max(3, 0.002 * row.target)
    assert mixing.take_mixed(nothing).count() == 0


def test_no_document_left_out_brings_a_mix_nearer(spark):
    rng = random.Random(4)
    rows = [(k, rng.choice("abcd"), rng.choice([0, 1, 3, 7, 20, 50, 400, 9000])) for k in range(800)]
    rows += [(1000 + k // 3, "d", 30) for k in range(30)]  # repeated ids
    mixed, sources = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, n long"), F.array("source"), F.col("n"))
    mixed = mixed.collect()
    for source in sources.collect():
        own = [row for row in mixed if row.source == source.source]
        gap = round(source.target) - sum(row.n * row["__copies"] for row in own)
        least = min(row["__copies"] for row in own if row.n)
        together = collections.Counter()
        for row in own:
            if row["__copies"] == least and row.n:
                together[row.doc_id] += row.n
        assert 2 * abs(gap) <= min(together.values()), (source, gap)


def test_flow_serves_overlapping_sources():
    # The shared words must go to b, which has few of its own.
    assert mixing.route({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}) == {("a",): 10, ("a", "b"): 10}
    assert mixing.route({("a",): 10, ("b",): 5}, {"a": 5, "b": 10}) == {("a",): 5, ("b",): 10}
    assert mixing.targets({"a": 10, None: 10, "b": 10}) == {"a": 20.0, "b": 25 / 3, None: 50 / 3}


def test_suffix_tree_scores(docs, nothing):
    learn = F.col("doc_id") % 5 != 1
    found = by_id(suffix_tree_lm.score_texts(docs, learn))
    tokens = [[*words(text), ""] for text in TEXTS]
    counts = collections.Counter(t for k, ts in enumerate(tokens) if k % 5 != 1 for t in ts)
    total = sum(counts.values())
    mass = total + 0.5 * (len(counts) + 1)
    for k, ts in enumerate(tokens):
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(ts), sum(t in counts for t in ts), total)
        assert found[k].base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / mass) for t in ts))
    assert sum(row.score for row in found.values()) > sum(row.base_score for row in found.values())
    assert suffix_tree_lm.score_texts(nothing, learn).count() == 0


def test_tree_probabilities_match_plain_counts_and_sum_to_one(spark):
    rng = random.Random(8)
    texts = [rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=rng.randint(1, 60)) for _ in range(40)] + [list("abcabd" * 9)] * 4
    counts, followers = collections.Counter(), collections.defaultdict(collections.Counter)
    for tokens in ([*text, ""] for text in texts):
        counts.update(tokens)
        for k, token in enumerate(tokens):
            for depth in range(1, min(3, k) + 1):
                followers[tuple(tokens[k - depth : k])][token] += 1
    mass = sum(counts.values()) + 0.5 * (len(counts) + 1)

    def probability(context, token):
        if not context:
            return (counts[token] + 0.5) / mass
        total, shorter = followers[context].total(), context[1:]
        p = {w: (n - 0.5) / total for w, n in followers[context].items() if n >= 2}
        if total < 20 or not p:
            return probability(shorter, token)
        q = {w: probability(shorter, w) for w in p}
        rest = (1 - sum(p.values())) / (1 - sum(q.values()))
        if sum(p[w] * math.log(p[w] / q[w]) for w in p) + (1 - sum(p.values())) * math.log(rest) < 0.02:
            return probability(shorter, token)
        return p[token] if token in p else rest * probability(shorter, token)

    for context in [(), ("a",), ("a", "b"), ("c", "a", "b")]:
        assert sum(probability(context, w) for w in [*counts, "unseen"]) == pytest.approx(1)
    held_out = [rng.choices("abcdefg", k=30) for _ in range(10)]
    rows = [(k, " ".join(text)) for k, text in enumerate(texts + held_out)]
    found = by_id(suffix_tree_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < len(texts)))
    for k, tokens in enumerate([*text, ""] for text in texts + held_out):
        expected = sum(math.log10(probability(tuple(tokens[max(0, i - 3) : i]), w)) for i, w in enumerate(tokens))
        assert found[k].score == pytest.approx(expected), k


def test_tree_keeps_its_contexts_in_a_larger_corpus(spark):
    phrase = [(k, "seldom seen") for k in range(30)]
    others = [(k + 30, " ".join(f"w{(k * 7 + i * i) % 997}" for i in range(60_000))) for k in range(70)]
    scored = lambda rows: by_id(suffix_tree_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)))[0]
    found = scored(phrase + others)
    assert found.score > found.base_score + 4


def test_tree_is_shuffled_to_few_words_of_a_text(spark, docs, monkeypatch):
    pairs = np.array([[1, 2], [-5, 7], [2**62, -(2**63)]], np.int64)
    expected = spark.createDataFrame(pairs.tolist(), "a long, b long").select(F.xxhash64("a", "b")).collect()
    assert hashing.mix_pairs(*pairs.view(np.uint64).T).view(np.int64).tolist() == [row[0] for row in expected]
    texts = docs.select(F.col("doc_id").alias("row"), "text")
    known = suffix_tree_lm.followed(texts, range(1, 2)).where("row = 3").select("context").distinct()
    kept = suffix_tree_lm.followed(texts, range(1, 4), suffix_tree_lm.sketch(known))
    assert {row.context for row in kept.select("context").distinct().collect()} == {row.context for row in known.collect()}
    scores = {k: row.score for k, row in by_id(suffix_tree_lm.score_texts(docs, F.lit(True))).items()}
    monkeypatch.setattr(suffix_tree_lm, "BROADCAST_ROWS", 9)
    assert {k: row.score for k, row in by_id(suffix_tree_lm.score_texts(docs, F.lit(True))).items()} == pytest.approx(scores)


def test_stored_tables_leave_no_shuffled_files(spark, scratch):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString(" ").split() if "/shuffle_" in name}
    before = shuffled()
    stored = suffix_tree_lm.store(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), f"{scratch}/stored")
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
    assert stored.agg(F.sum("count")).first()[0] == 1000


def test_only_words_held_by_the_tree_are_looked_for(docs):
    texts = docs.select(F.col("doc_id").alias("row"), "text")
    steps = suffix_tree_lm.followed(texts, range(1, 4))
    wanted = steps.where("row = 3").select(F.xxhash64("context", "word").alias("context")).distinct()
    everything = suffix_tree_lm.sketch(steps.select("context"))
    found = suffix_tree_lm.followed(texts, range(1, 4), everything, suffix_tree_lm.sketch(wanted))
    pairs = {row[0] for row in found.select(F.xxhash64("context", "word")).distinct().collect()}
    wanted = {row.context for row in wanted.collect()}
    assert wanted <= pairs and len(pairs - wanted) <= 5  # a sketch lets a few others pass


def test_token_counts_match_a_unigram_model(docs, nothing):
    from tokenizers import Tokenizer, models

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = [("\u0100", -99.0), *((piece.decode("latin-1"), score) for piece, score in token_counts.load_scores(path).items())]
    model = Tokenizer(models.Unigram(pieces, 0, False))
    found = by_id(token_counts.token_counts(docs, path))
    for k, text in enumerate(TEXTS):
        expected = sum(len(model.encode(part.decode("latin-1")).ids) for part in token_counts.pretokens_of(text) if part)
        assert (found[k].n_tokens, found[k].n_bytes) == (expected, len((text or "").encode())), k
    assert token_counts.token_counts(nothing, path).count() == 0


def test_token_files_round_trip(spark, docs, nothing, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(docs, path, f"{scratch}/ids")
    found, start = by_id(token_files.read_token_files(spark, f"{scratch}/ids")), 0
    for k, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[k].start, np.frombuffer(found[k].ids, "<u4").tolist()) == (start, ids), k
        start += len(ids)
    token_files.write_token_files(nothing, path, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_encoder_agrees_with_plain_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, rng = token_files.Encoder(path), random.Random(5)
    pieces = [" ", " ", "  ", "\n", "\t", "\r", "a", "the", "\u00a0", "\u3000", "\u0120", "\u00e9", "\u65e5", "23", "'s", ".", "!!", "\x85", "\0", "<|endoftext|>"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(25))) for _ in range(20_000)]
    plain = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    found = [ids for k in range(0, len(texts), 500) for ids in encoder(texts[k : k + 500])]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [encoded.ids for encoded in plain]


def test_encoder_takes_texts_of_one_word_and_all_plain_characters():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, rng = token_files.Encoder(path), random.Random(6)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(["", "word"])] == [encoder.tokenizer.encode(text).ids for text in ("", "word")]
    plain = [chr(k) for k in range(0x250) if token_files.PLAIN.fullmatch(" " + chr(k))]
    pieces = [*plain, *["'", "'s", "'ll", "'re", "n't", "\n", "\n\n", "\t", "the", "ing", "42", "...", " "] * 20]
    texts = ["x " + "".join(rng.choices(pieces, k=rng.randrange(25))) for _ in range(20_000)] + [f"a b{x}c {x} {x}1" for x in plain]
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.by_piece and [np.frombuffer(ids, "<u4").tolist() for ids in encoder(texts)] == [encoded.ids for encoded in expected]


def test_encoder_forgets_words_and_takes_little_memory_for_them(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(token_files, "REMEMBERED", 1000)
    encoder, rng = token_files.Encoder(path), random.Random(7)
    texts = [" ".join("".join(rng.choices("aeionrst\n,\u65e5", k=rng.randint(1, 5))) for _ in range(200)) for _ in range(60)]
    for text in texts:
        assert np.frombuffer(encoder([text, text])[1], "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for memory in (encoder.words, encoder.pieces):
            assert len(memory.parts) == len(memory.ids) <= 1000
            assert memory.parts.nbytes + memory.ids.nbytes + memory.met.nbytes < 60_000


def test_classifier_tells_held_out_texts_apart(spark, docs, nothing):
    rng = random.Random(3)
    good = lambda: " ".join("".join(rng.choices("aeiorst", k=5)) for _ in range(80))
    bad = lambda: " ".join("".join(rng.choices("AX#*!", k=5)) for _ in range(80))
    labelled = spark.createDataFrame([(k, (good if k % 2 else bad)(), k % 2) for k in range(120)], "doc_id long, text string, label int")
    model = quality_classifier.fit(labelled.where("doc_id < 80"))
    held = quality_classifier.score(labelled.where("doc_id >= 80"), model).collect()
    assert all((row.score >= 0.7) == bool(row.label) for row in held)
    everything = quality_classifier.score(docs, model, "size")
    assert everything.count() == len(TEXTS) and everything.where("size is null or size < 0 or size > 1").count() == 0
    assert quality_classifier.score(nothing, quality_classifier.fit(labelled.limit(0))).count() == 0


def test_classifier_accepts_clean_texts_of_any_length(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aeiorstlnd", k=rng.randint(2, 9))) for _ in range(5000)]
    clean = lambda n: " ".join(rng.choices(vocabulary, k=n))
    repeating = lambda n: " ".join(rng.choices(rng.sample(vocabulary, 12), k=n))
    labelled = [(k, (clean if k % 2 else repeating)(rng.randint(100, 400)), k % 2) for k in range(200)]
    model = quality_classifier.fit(spark.createDataFrame(labelled, "doc_id long, text string, label int"))
    long = [(k, (clean if k % 2 else repeating)(n), k % 2) for k, n in enumerate([9_000, 9_000, 20_000, 20_000, 70_000, 70_000])]
    found = quality_classifier.score(spark.createDataFrame(long, "doc_id long, text string, label int"), model).collect()
    assert [row.score >= 0.7 for row in found] == [bool(row.label) for row in found]
