"""Token counts under a unigram model, scored once for each shared prefix.

A text is cut before every space that follows anything, so that a space leads the
word after it. The distinct cuts, called pre-tokens, form a trie. The best
segmentation of a prefix does not depend on what follows, so its score is worked
out once for all pre-tokens that start with it. The trie is walked depth first,
in sorted order, which keeps only the path to the current leaf in memory; what
stays of each leaf is its token count.

Piece probabilities follow Zipf's law in the rank that a public vocabulary gives
to each piece. The vocabulary holds every single byte, so any text has a count.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Pre-tokens whose counts a task remembers from one batch of documents to the next.
REMEMBERED = 500_000


def load_scores(path: str) -> dict[bytes, float]:
    """Log probabilities of the pieces in a rank file: lines of a base64 piece and its rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


def with_endings(scores: dict[bytes, float]) -> dict[bytes, float]:
    """``scores`` and, at minus infinity, every ending of a piece that is no piece itself."""
    endings = {piece[k:]: -math.inf for piece in scores for k in range(1, len(piece))}
    return endings | scores


def count_tokens(pretokens: set[bytes], scores: dict[bytes, float]) -> dict[bytes, int]:
    """Tokens in the most probable segmentation of each pre-token; the shorter one of equals."""
    counts: dict[bytes, int] = {}
    best, tokens, last = [0.0], [0], b""
    for pretoken in sorted(pretokens):
        shared = 0
        for a, b in zip(last, pretoken):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(pretoken) + 1):
            top, least = -math.inf, 0
            for start in range(end - 1, -1, -1):
                score = scores.get(pretoken[start:end])
                if score is None:  # no piece ends so, nor does any longer one
                    break
                score += best[start]
                if score > top or score == top and tokens[start] + 1 < least:
                    top, least = score, tokens[start] + 1
            best.append(top)
            tokens.append(least)
        counts[pretoken] = tokens[-1]
        last = pretoken
    return counts


def pretokens_of(text: str | None) -> list[bytes]:
    """The pre-tokens of a text, each but the first with its leading space."""
    first, *rest = (text or "").encode().split(b" ")
    return [first, *[b" " + word for word in rest]]


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_bytes, n_pretokens, n_tokens`` of every row; null and empty texts have no tokens.

    ``vocabulary`` is the path of a rank file, read once by the driver.
    """
    table = docs.sparkSession.sparkContext.broadcast(with_endings(load_scores(vocabulary)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {b"": 0}
        for batch in batches:
            texts = batch.column("text")
            fresh: set[bytes] = set()
            for text in texts:
                fresh.update(pretokens_of(text.as_py()))
            if len(known) > REMEMBERED:
                known = {b"": 0}
            known |= count_tokens(fresh - known.keys(), table.value)
            rows = []
            for text in texts:
                parts = pretokens_of(text.as_py())
                rows.append((sum(map(len, parts)), len(parts) - (parts == [b""]), sum(map(known.__getitem__, parts))))
            figures = [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], [], []))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *figures], ["doc_id", "n_bytes", "n_pretokens", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_pretokens long, n_tokens long")
