"""Packing of tokenised documents into training sequences of bounded length.

Documents are laid end to end in the order of the table and cut into windows of at
most ``length`` tokens. The cuts minimise padding plus penalties: a cut is free of
penalty at the end of a document, cheap at the end of a sentence and dearer inside one.
A window whose length is a power of two needs no padding, any other is padded to
``length``. The cheapest cuts are found by dynamic programming from left to right,
with the best earlier cut of every window kept in a monotone queue.

Each task packs its own part of the table in blocks of about :data:`BLOCK_TOKENS`, so
nothing is shuffled and memory is bounded by a block or one document, whichever is
longer. A NULL or empty text is its closing token alone. Repeated rows are packed each
for itself; columns other than ``doc_id`` and ``text`` are not carried along. An empty
table gives an empty result.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

BLOCK_TOKENS = 1 << 20
#: Penalties of a cut, in tokens of padding.
DOCUMENT_CUT, SENTENCE_CUT, WORD_CUT = 1, 5, 13
#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CLOSING_TOKEN = 0
PIECES = "start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def load_tokenizer(folder: str | None = None) -> tuple[Callable[[str], np.ndarray], np.ndarray]:
    """The function from a text to its token ids, and which ids end a sentence.

    ``folder`` (default: the environment variable ``TOKENIZER_DIR``) holds the vocabulary
    ``byte_bpe_50k`` in both its forms. The rank file is used for speed; the other form
    gives the same ids and takes the texts whose runs of blanks are too long for the first.
    """
    import tiktoken

    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})
    closes = np.zeros(len(ranks) + 1, bool)
    closes[[rank for token, rank in ranks.items() if token.rstrip(b" ").endswith((b".", b"!", b"?", b"\n"))]] = True

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer
            whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode, closes


def cut_penalties(document_ends: np.ndarray, sentence_ends: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """The places where a window may end, in order, with the penalty of each.

    Besides the ends of documents and sentences these are the ends of full windows that
    start at one of them, and as many more as a sentence longer than a window needs.
    """
    total = int(document_ends[-1])
    penalty = np.full(total + 1, -1)
    starts = np.concatenate(([0], sentence_ends, document_ends))
    full = starts + length
    penalty[full[full < total]] = WORD_CUT
    penalty[sentence_ends] = SENTENCE_CUT
    penalty[document_ends] = DOCUMENT_CUT
    penalty[0] = 0
    places = np.flatnonzero(penalty >= 0)
    for i in np.flatnonzero(np.diff(places) > length):
        penalty[places[i] + length:places[i + 1]:length] = WORD_CUT
    places = np.flatnonzero(penalty >= 0)
    return places.tolist(), penalty[places].tolist()


def choose_cuts(places: list[int], penalties: list[int], length: int) -> list[int]:
    """The cheapest ends of windows of at most ``length`` tokens, the first being 0.

    ``places`` starts at 0 and has no gap above ``length``. A window from i to j costs
    ``length - (j - i)``, or nothing if its length is a power of two, and the penalty
    at j. The queue holds the earlier cuts in reach by rising cost + place; its head is
    the best start of a padded window.
    """
    far = 1 << 60
    cost, before = [far] * (places[-1] + 1), {}
    cost[0] = 0
    queue = deque([(0, 0)])
    powers = [1 << k for k in range(length.bit_length()) if 1 << k <= length]
    for place, penalty in zip(places[1:], penalties[1:]):
        while queue[0][1] < place - length:
            queue.popleft()
        best, start = queue[0]
        best += length - place
        for power in powers:
            if power > place:
                break
            if cost[place - power] < best:
                best, start = cost[place - power], place - power
        cost[place], before[place] = best + penalty, start
        while queue and queue[-1][0] >= best + penalty + place:
            queue.pop()
        queue.append((best + penalty + place, place))
    cuts = [places[-1]]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return cuts[::-1]


def pack_block(documents: list[np.ndarray], closes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``document, start, end, sequence, offset`` of every piece of one block, in order."""
    ids = np.concatenate(documents)
    ends = np.cumsum([len(d) for d in documents])
    cuts = np.array(choose_cuts(*cut_penalties(ends, np.flatnonzero(closes[ids]) + 1, length), length))
    edges = np.union1d(cuts, ends)
    left, right = np.concatenate(([0], edges[edges > 0][:-1])), edges[edges > 0]
    document = np.searchsorted(ends, left, "right")
    sequence = np.searchsorted(cuts, left, "right") - 1
    first = np.concatenate(([0], ends[:-1]))[document]
    return document, left - first, right - first, sequence, left - cuts[sequence]


def pack_documents(documents: DataFrame, length: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document: ``doc_id`` and the columns of :data:`PIECES`.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers, ``start``
    the number of the document's ids before it, ``doc_tokens`` all of them with the closing
    token. ``sequence_id`` names the sequence and ``offset`` the piece's place there.
    """
    if length < 1:
        raise ValueError("a sequence holds at least one token")
    doc_id = documents.schema["doc_id"]
    schema = StructType([StructField("doc_id", doc_id.dataType), *StructType.fromDDL(PIECES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, closes = load_tokenizer(tokenizer_dir)
        next_sequence = TaskContext.get().partitionId() << 33

        def packed(names: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal next_sequence
            document, start, end, sequence, offset = pack_block(tokens, closes, length)
            pieces = [tokens[d][s:e].tobytes() for d, s, e in zip(document, start, end)]
            sizes = np.array([len(t) for t in tokens])[document]
            columns = [pa.array(names, kind).take(pa.array(document)), pa.array(start), pa.array(pieces, pa.binary()),
                       pa.array(sizes), pa.array(sequence + next_sequence), pa.array(offset)]
            next_sequence += int(sequence[-1]) + 1
            return pa.RecordBatch.from_arrays(columns, schema.names)

        names, tokens, held = [], [], 0
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for name, text in zip(batch.column("doc_id"), batch.column("text")):
                names.append(name.as_py())
                tokens.append(np.append(encode(text.as_py() or ""), CLOSING_TOKEN).astype("<u4"))
                held += len(tokens[-1])
                if held >= BLOCK_TOKENS:
                    yield packed(names, tokens)
                    names, tokens, held = [], [], 0
        if tokens:
            yield packed(names, tokens)

    return documents.select("doc_id", "text").mapInArrow(run, schema)
