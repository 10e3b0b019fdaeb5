"""Ties, repeated passages, small groups and the corpus pipeline, on made-up rows."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from formatbench.llm import decontamination, jobs, quality_classifier, quality_rules, token_files
from formatbench.sources.tables import load_table

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, shard string"


def test_tied_neighbours_all_vote():
    rng = np.random.default_rng(2)
    near = np.repeat([[1.0, 0.0]], 40, axis=0).astype(np.float32)
    labels = np.arange(40) % 2
    for order in (np.arange(40), np.argsort(labels), rng.permutation(40)):
        model = quality_classifier.Model(np.eye(2, dtype=np.float32), near[order], labels[order], 0.3)
        assert quality_classifier.vote(model, np.array([[2.0, 0.1], [-1.0, 0.0]], np.float32)).tolist() == pytest.approx([0.5, 0.3])


def test_grammar_goes_on_until_no_pair_is_frequent():
    rng = np.random.default_rng(1)
    ids = np.tile(rng.integers(3, 50_000, 400), 2000).astype("<u4")
    ends = np.zeros(len(ids), bool)
    ends[-1] = True
    sequence, _, rules, lengths = token_files.compress(ids, ends.copy())
    assert len(sequence) < 1000
    assert (token_files.expand(sequence, rules, lengths)[0] == ids).all()


def test_limits_change_smoothly_with_the_size_of_a_group(spark):
    rows = [(k, "Word " * 60 if k < 1000 else "word " * 60, "en", "large" if k < 1000 else "small") for k in range(1000 + 199)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    limit = lambda table: quality_rules.limits(quality_rules.measure(table)).where("source = 'small'").first().max_capital_share
    assert limit(rows) == pytest.approx(limit(rows.union(rows.where("doc_id = 1100"))), rel=0.01)


def odd_documents(spark):
    """Clean documents, copies, one with a benchmark passage, and rows with nulls and repeats."""
    clean = [" ".join(f"w{(k + 1) * i * i % 9973}" for i in range(80 + k)) for k in range(30)]
    texts = [*clean, clean[0], clean[1] + " more", "before " + " ".join(f"q{i}" for i in range(12)) + " behind", None, ""]
    rows = [(k, text, ["en", None][k % 2], ["a", "b", None][k % 3], 1, 2, "clash") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, clean[7], None, None, None, None, None)], COLUMNS)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = odd_documents(spark)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("i1", " ".join(f"Q{i}" for i in range(12))), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_take_odd_and_empty_tables(spark, tables):
    docs = load_table(spark, tables, "documents")
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            result = stage(spark, table, tables)
            rows = result.count()
            assert rows <= 2 * table.count() and (rows > 0) == (table is docs), name
            assert name == "shards" or result.columns == docs.columns, name


def test_stages_take_effect(spark, tables):
    docs = load_table(spark, tables, "documents")
    ids = lambda stage: {row.doc_id for row in stage(spark, docs, tables).collect()}
    everything = {row.doc_id for row in docs.collect()}
    assert everything - ids(corpus_pipeline.drop_near_copies) == {30, 31}
    assert everything - ids(corpus_pipeline.drop_benchmark_passages) == {32}
    assert set(range(30)) <= ids(corpus_pipeline.keep_good)
    assert corpus_pipeline.run(spark, tables).where("doc_id in (30, 31, 32)").isEmpty()


def test_near_passages_are_not_contamination(spark):
    item = [f"t{i}" for i in range(14)]
    changed = ["x" if i in (3, 9) else word for i, word in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(changed)), (2, " ".join(item[:10]))], "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(item))], "item_id string, text string")
    found = {row.doc_id: (row.contaminated, row.near_items) for row in decontamination.find_passages(docs, items).collect()}
    assert found == {1: (False, 1), 2: (True, 1)}
    assert [row.doc_id for row in decontamination.drop_contaminated(docs, items).collect()] == [1]


def test_digests_and_folds_of_jobs(spark, tables):
    docs = {row.doc_id: row for row in load_table(spark, tables, "documents").where("doc_id is not null").dropDuplicates(["doc_id"]).collect()}
    fold = lambda doc_id, of: zlib.crc32(str(doc_id).encode()) % of
    rows = lambda job: {row.doc_id: row for row in job(spark, tables).where("doc_id is not null").collect()}
    passages = rows(jobs.benchmark_passages)
    assert {k: row.items_sha256 for k, row in passages.items()} == {k: hashlib.sha256(b"i1" if k == 32 else b"").hexdigest() for k in docs}
    scores = rows(jobs.quality_scores)
    assert all(row.held_out == (fold(k, 4) == 2) and row.predicted == (row.score >= 0.7) for k, row in scores.items())
    mixed = jobs.source_mix(spark, tables).agg(F.max(F.col("taken") - 2 * F.col("size"))).first()[0]
    assert mixed <= 0
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k, row in rows(jobs.encoded_documents).items():
        ids = [*tokenizer.encode(docs[k].text or "", add_special_tokens=False).ids, 2]
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
