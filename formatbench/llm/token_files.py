"""Token-id files compressed by a grammar for each block of documents.

Documents are encoded in order of their ids and packed into blocks. In every
block the frequent pairs of neighbouring ids are replaced by new symbols, again
and again; a rule says which two symbols one stands for. No pair reaches across
the end of a document, so each document keeps its own run of symbols and can be
decoded alone. The lengths of the rules' expansions tell where any id lies
without decoding what comes before it.

A file set is a Parquet dataset with one row a block:

    shard, block   order of the blocks; documents rise from one to the next
    first          ids before the block in its shard
    doc_ids        the ids of its documents
    symbols        symbols of each document
    rules          two symbols for each rule; the first rule makes symbol 2^20
    lengths        ids in the expansion of each rule
    sequence       the symbols of all its documents
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formatbench.llm.hashing import BASE

END = 2
#: Ids in a block, but for what the last document adds.
BLOCK_IDS = 1_000_000
#: Symbols from here on stand for pairs.
FIRST_RULE = 1 << 20
#: A pair is worth a rule if it occurs this often in a block.
WORTH = 32
#: A round replaces all pairs at least this fraction as frequent as the most frequent one.
BREADTH = 8
#: Pairs are counted by hashes of so many bits first; the counts fit a processor's cache.
HASH_BITS = 17
#: A Python worker that remembers more words, or more pieces of words, forgets all but half as many; each takes about 40 bytes.
REMEMBERED = 400_000
#: Texts are encoded in slices of about so many bytes.
SLICE = 1 << 22

BLOCKS = "shard int, block int, first long, ids long, doc_ids array<long>, symbols array<int>, rules array<int>, lengths array<int>, sequence array<int>"


#: More white space than one space between words, which may be one token. The class has all that Python takes for a space.
SPACE_RUN = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}] "


def cuts(text: str) -> list[str]:
    """``text`` cut before single spaces, where a byte-level vocabulary always starts a new token."""
    if re.search(r"\s ", text):
        return re.split(r"(?<=\S)(?= )", text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


#: A cut with one space, at its start: its first token is its only one that begins with a space.
ONE_SPACE = re.compile(r" \S(?:[^ ]*\S)?")
#: Such cuts are encoded this many at a time, as one text.
JOINED = 100

_LETTERS, _MARKS = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F", r"!-/:;=>?@\[-`{}~"
#: Such cuts of common characters only, and the pieces into which a byte-level tokenizer cuts them unless they hold a run of white space.
PLAIN = re.compile(rf" [{_LETTERS}0-9{_MARKS}](?:[{_LETTERS}0-9{_MARKS}\t\n\r]*[{_LETTERS}0-9{_MARKS}])?")
PIECES = rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[{_MARKS}]+|[\t\n\r]"


def byte_signs() -> dict[int, str]:
    """The characters by which a byte-level vocabulary writes bytes: printable ones as they are, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + k) for k, byte in enumerate(others)}


SIGNS = byte_signs()


def binaries(data: pa.Buffer, ends: np.ndarray) -> pa.LargeBinaryArray:
    """``data`` cut at ``ends``, of which the first is where it begins."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), data])


def packed_ids(ids: Iterable[list[int]]) -> pa.LargeBinaryArray:
    held, ends = array("I"), [0]
    for one in ids:
        held.extend(one)
        ends.append(4 * len(held))
    return binaries(pa.py_buffer(np.asarray(held, "<u4").tobytes()), np.array(ends))


def put_together(ids: pa.LargeBinaryArray, which: pa.Array, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """The ``ids`` of the parts ``which``, joined from each of ``bounds`` to the next."""
    taken = ids.take(which)
    ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset :] if len(taken) else np.zeros(1, np.int64)
    return binaries(taken.buffers()[2] or pa.py_buffer(b""), ends[bounds])


class Memory:
    """The ids of parts of texts, of which those not met for long are forgotten."""

    def __init__(self, encode: Callable[[pa.Array], pa.LargeBinaryArray]):
        self.encode = encode
        self.parts, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())
        self.met, self.calls = np.zeros(0, np.int64), 0

    def __call__(self, parts: pa.Array) -> pa.LargeBinaryArray:
        """The ids of each of ``parts``, which differ from each other."""
        at = pc.index_in(parts, value_set=self.parts)
        unknown = at.is_null()
        new, place = parts.filter(unknown), at.fill_null(0).to_numpy().astype(np.int64)
        place[unknown.to_numpy(zero_copy_only=False)] = len(self.parts) + np.arange(len(new))
        self.calls += 1
        self.parts, self.ids = pa.concat_arrays([self.parts, new]), pa.concat_arrays([self.ids, self.encode(new)])
        self.met = np.append(self.met, np.zeros(len(new), np.int64))
        self.met[place] = self.calls
        found = self.ids.take(pa.array(place))
        if len(self.parts) > REMEMBERED:
            lately = np.sort(np.argsort(-self.met, kind="stable")[: REMEMBERED // 2])
            self.parts, self.ids, self.met = self.parts.take(pa.array(lately)), self.ids.take(pa.array(lately)), self.met[lately]
        return found


class Encoder:
    """Encodes texts to little-endian 32-bit ids, remembering the ids of words and pieces of words that it has met lately."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks run side by side already
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[number for token, number in vocabulary.items() if token.startswith(SIGNS[ord(" ")])]] = True
        cutter, added = self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        #: Whether the pieces of plain cuts are known without asking the tokenizer.
        self.by_piece = (
            isinstance(self.tokenizer.model, models.BPE)
            and isinstance(cutter, pre_tokenizers.ByteLevel)
            and cutter.use_regex
            and not cutter.add_prefix_space
            and self.tokenizer.normalizer is None
            and not any(PLAIN.fullmatch(" " + token.content.strip()) for token in added)
        )
        self.words, self.pieces = Memory(self.encode_words), Memory(self.encode_pieces)

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [encoded.ids for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_pieces(self, pieces: pa.Array) -> pa.LargeBinaryArray:
        signs = "\0".join(pieces.to_pylist()).encode().decode("latin-1").translate(SIGNS).split(SIGNS[0])
        tokenize = self.tokenizer.model.tokenize
        return packed_ids([token.id for token in tokenize(piece)] for piece in signs[: len(pieces)])

    def encode_plain(self, words: pa.Array) -> pa.LargeBinaryArray:
        """The ids of plain ``words``, many of which share their pieces."""
        cut = pc.split_pattern(pc.replace_substring_regex(words, PIECES, r"\0" + "\0"), "\0")
        pieces = cut.flatten().dictionary_encode()
        return put_together(self.pieces(pieces.dictionary), pieces.indices, cut.offsets.to_numpy())

    def encode_others(self, words: list[str]) -> pa.LargeBinaryArray:
        joined = [bool(ONE_SPACE.fullmatch(word)) for word in words]
        together, alone = [word for word, one in zip(words, joined) if one], [word for word, one in zip(words, joined) if not one]
        texts = ["".join(together[k : k + JOINED]) for k in range(0, len(together), JOINED)]
        ids = np.fromiter(chain.from_iterable(self.ids(texts)), "<u4")
        found = pa.concat_arrays([binaries(pa.py_buffer(ids.tobytes()), 4 * np.append(np.flatnonzero(self.spaced[ids]), len(ids))), packed_ids(self.ids(alone))])
        return found.take(pa.array(np.argsort(np.argsort(~np.array(joined, bool), kind="stable"))))

    def encode_words(self, words: pa.Array) -> pa.LargeBinaryArray:
        """The ids of ``words``, each with the space before it."""
        if not self.by_piece:
            return self.encode_others(words.to_pylist())
        plain = pc.and_not(pc.match_substring_regex(words, f"^(?:{PLAIN.pattern})$"), pc.match_substring_regex(words, r"[\t\n\r]{2}"))
        found = pa.concat_arrays([self.encode_plain(words.filter(plain)), self.encode_others(words.filter(pc.invert(plain)).to_pylist())])
        return found.take(pa.array(np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; equal words of all texts are looked up once."""
        column = pa.array(texts, pa.string())
        uneven = pc.match_substring_regex(column, SPACE_RUN)
        split = pc.split_pattern(pc.if_else(uneven, "", column), " ")
        words, starts = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        first = split.flatten().take(pa.array(starts[:-1])).dictionary_encode()
        which = words.indices.to_numpy().astype(np.int64)
        which[starts[:-1]] = len(words.dictionary) + first.indices.to_numpy()
        parts = pa.concat_arrays([pc.binary_join_element_wise("", words.dictionary, " "), first.dictionary])
        encoded = put_together(self.words(parts), pa.array(which), starts).to_pylist()
        if at := np.flatnonzero(uneven.to_numpy(zero_copy_only=False)).tolist():
            cut = [cuts(texts[k]) for k in at]
            parts = pa.array(list(chain.from_iterable(cut)), pa.string()).dictionary_encode()
            found = put_together(self.words(parts.dictionary), parts.indices, np.cumsum([0, *map(len, cut)]))
            for k, ids in zip(at, found.to_pylist()):
                encoded[k] = ids
        pa.default_memory_pool().release_unused()  # else each worker keeps the most that it ever took
        return encoded


@cache
def shared_encoder(path: str) -> Encoder:
    """The encoder that a Python worker keeps from one task to the next, with the words it remembers."""
    return Encoder(path)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(sequence, ends, rules, lengths)``; ``ends`` marks the last symbol of each document."""
    sequence, rules, lengths = ids.astype(np.int64), np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
    while True:
        pairs = sequence[:-1] << 32 | sequence[1:]
        # Only pairs whose hash is frequent enough can be so themselves; this spares sorting the rest.
        hashed = (pairs.view(np.uint64) * np.uint64(BASE) >> np.uint64(64 - HASH_BITS)).view(np.int64)
        hashed[ends[:-1]] = 1 << HASH_BITS  # no pair: the second symbol starts another document
        held = np.bincount(hashed, minlength=(1 << HASH_BITS) + 1)
        held[1 << HASH_BITS] = 0
        if held.max() < WORTH:
            break
        top = np.unique(pairs[hashed == held.argmax()], return_counts=True)[1].max()
        at = np.flatnonzero(held[hashed] >= max(WORTH, top // BREADTH))
        pairs = pairs[at]
        kinds, counts = np.unique(pairs, return_counts=True)
        if not len(kinds) or counts.max() < WORTH:
            break
        chosen = kinds[counts >= max(WORTH, counts.max() // BREADTH)]
        rule = np.minimum(np.searchsorted(chosen, pairs), len(chosen) - 1)
        found = chosen[rule] == pairs
        at, rule = at[found], rule[found]
        # Of pairs that overlap in a row, every other one is replaced.
        starts = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        apart = (np.arange(len(at)) - starts) % 2 == 0
        at, rule = at[apart], rule[apart]
        made = np.stack([chosen >> 32, chosen & 0xFFFFFFFF], axis=1)
        sequence[at] = FIRST_RULE + len(rules) + rule
        ends[at] = ends[at + 1]
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence, ends = sequence[keep], ends[keep]
        size = lambda symbols: np.where(symbols < FIRST_RULE, 1, lengths[np.maximum(symbols - FIRST_RULE, 0)] if len(lengths) else 1)
        lengths = np.concatenate([lengths, size(made[:, 0]) + size(made[:, 1])])
        rules = np.concatenate([rules, made])
    return sequence, ends, rules, lengths


def expand(sequence: np.ndarray, rules: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, sizes)``: the ids that ``sequence`` stands for, and how many each of its symbols makes."""
    table: list[bytes] = []
    whole = lambda symbol: table[symbol - FIRST_RULE] if symbol >= FIRST_RULE else symbol.to_bytes(4, "little")
    for left, right in rules.reshape(-1, 2).tolist():
        table.append(whole(left) + whole(right))
    expanded = np.frombuffer(b"".join(table), "<u4")
    ruled = sequence >= FIRST_RULE
    rule = sequence[ruled] - FIRST_RULE
    sizes = np.ones(len(sequence), np.int64)
    sizes[ruled] = lengths[rule]
    ids = np.repeat(sequence, sizes).astype("<u4")
    # Each rule's ids follow one another in ``expanded``, from where the rules before it end.
    source, target = (np.cumsum(lengths, dtype=np.int64) - lengths)[rule], np.cumsum(sizes[ruled]) - sizes[ruled]
    ids[np.repeat(ruled, sizes)] = expanded[np.repeat(source - target, sizes[ruled]) + np.arange(sizes[ruled].sum())]
    return ids, sizes


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode all texts and write them to ``path`` in ascending order of ``doc_id``.

    Each document ends with id 2; a null or empty text has only that. Rows
    without a ``doc_id`` come first, and rows that share one keep any order.
    ``tokenizer`` is a path that every executor can read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = shared_encoder(tokenizer), TaskContext.get().partitionId()
        end = END.to_bytes(4, "little")
        block, first, doc_ids, encoded, held = 0, 0, [], [], 0

        def packed() -> pa.RecordBatch:
            ends = np.zeros(held, bool)
            ends[np.cumsum([len(ids) // 4 for ids in encoded]) - 1] = True
            sequence, ends, rules, lengths = compress(np.frombuffer(b"".join(encoded), "<u4"), ends)
            symbols = np.diff(np.flatnonzero(ends), prepend=-1)
            lists = [pa.array([x], pa.list_(pa.int32())) for x in (symbols, rules.ravel(), lengths, sequence)]
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([first]), pa.array([held]), pa.array([doc_ids], pa.list_(pa.int64())), *lists],
                ["shard", "block", "first", "ids", "doc_ids", "symbols", "rules", "lengths", "sequence"],
            )

        for batch in batches:
            rows = max(1, batch.num_rows * SLICE // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                for doc_id, ids in zip(part.column(0).to_pylist(), encode([text or "" for text in part.column(1).to_pylist()])):
                    doc_ids.append(doc_id)
                    encoded.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= BLOCK_IDS:
                        yield packed()
                        block, first, doc_ids, encoded, held = block + 1, first + held, [], [], 0
        if held:
            yield packed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it. ``ids`` are
    little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                values = lambda name: batch.column(name)[k].values.to_numpy(zero_copy_only=False)
                ids, sizes = expand(values("sequence"), values("rules"), values("lengths"))
                symbols = values("symbols").astype(np.int64)
                held = np.add.reduceat(sizes, np.cumsum(symbols) - symbols)
                ends = np.cumsum(held)
                data = memoryview(ids.tobytes())
                texts = pa.array([data[4 * (end - size) : 4 * end] for end, size in zip(ends.tolist(), held.tolist())], pa.binary())
                starts = batch.column("start")[k].as_py() + ends - held
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[k].values, pa.array(starts), pa.array(held), texts], ["doc_id", "start", "n_tokens", "ids"])
            pa.default_memory_pool().release_unused()

    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("ids").alias("held")).select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(shards), "shard").select("doc_ids", "symbols", "rules", "lengths", "sequence", (F.col("before") + F.col("first")).alias("start"))
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")

