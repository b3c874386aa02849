"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split into pieces without a regular expression.  Every code point gets
a class (letter, number, white space, apostrophe, ...), every class is a function
from the splitter's state to its next state, and composing functions is
associative.  So long runs of text are composed side by side, and a scan over
the composed functions gives the state before every code point at once, which
tells whether a piece starts there.

The pieces are byte slices that look up their tokens in a cache; only pieces not
seen before go through pair merging, one by one.  Every token keeps its end offset in the
text's bytes, which is where decoding puts its bytes back.

The split is that of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.words import SLICE_BYTES, text_slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CACHE_PIECES = 1 << 17
CACHE_BYTES = 1 << 23
PIECES_AT_ONCE = 1 << 15
TEXT_BYTES = 1 << 19
SCAN_WIDTH = 256

LETTER, NUMBER, OTHER, QUOTE, JOINING_SPACE, LAST_WHITE, WHITE, ENDING, LEADING = range(9)
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, IN_WHITE, AFTER_QUOTE, IN_ENDING = range(8)


def _step(kind: int, state: int) -> tuple[int, bool]:
    """Next state, and whether a piece starts at a code point of this class.

    ENDING is a letter that alone ends a contraction ('s, 't, 'm, 'd), LEADING
    the first letter of a two-letter one ('re, 've, 'll).  JOINING_SPACE is a
    blank before something that is not white, which joins the next piece;
    LAST_WHITE is any other white space there, a piece of its own.
    """
    if kind in (LETTER, ENDING, LEADING):
        if state == IN_ENDING or (state == AFTER_QUOTE and kind == ENDING):
            return FRESH, False
        if state == AFTER_QUOTE and kind == LEADING:
            return IN_ENDING, False
        return IN_LETTERS, state not in (IN_LETTERS, AFTER_SPACE)
    if kind == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, AFTER_SPACE)
    if kind in (OTHER, QUOTE):
        if state in (IN_OTHER, AFTER_QUOTE, AFTER_SPACE):
            return IN_OTHER, False
        return (AFTER_QUOTE if kind == QUOTE else IN_OTHER), True
    if kind == JOINING_SPACE:
        return AFTER_SPACE, True
    if kind == LAST_WHITE:
        return FRESH, True
    return IN_WHITE, state != IN_WHITE


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The transition functions and all their compositions.

    Number k is class k inside a text, k + 9 the same class as the first code
    point of a text, and 18 changes nothing.  Returns next state by (function,
    state), start of a piece by (function, state), and composition by (first,
    second).
    """
    steps = [[_step(kind, s) for s in range(8)] for kind in range(9)]
    steps += [[row[FRESH]] * 8 for row in steps] + [[(s, False) for s in range(8)]]
    known = {}
    table = [tuple(to for to, _ in row) for row in steps]
    for k, f in enumerate(table):
        known.setdefault(f, k)
    product: list[list[int]] = []
    k = 0
    while k < len(table):
        for j in range(len(table)):
            for f, g in ((table[k], table[j]), (table[j], table[k])):
                made = tuple(g[s] for s in f)
                if made not in known:
                    known[made] = len(table)
                    table.append(made)
        k += 1
    product = [[known[tuple(g[s] for s in f)] for g in table] for f in table]
    return (np.array(table, np.uint8), np.array([[new for _, new in row] for row in steps], bool),
            np.array(product, np.uint16))


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of each code point, apart from what depends on its neighbours."""
    every = "".join(map(chr, range(0xD800))) + " " * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", WHITE)):
        for m in regex.finditer(pattern, every):
            classes[m.start():m.end()] = kind
    classes[ord("'")] = QUOTE
    return classes


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mask of the code points where a piece starts; ``first`` holds where each text begins."""
    n = len(points)
    if n == 0:
        return np.zeros(0, bool)
    kinds = _classes()[points]
    last = np.zeros(n, bool)
    last[first[first > 0] - 1] = True
    last[-1] = True
    following = np.append(points[1:], 0)
    white = kinds == WHITE
    before_other = white & ~np.append(white[1:], True) & ~last
    kinds[before_other] = np.where(points[before_other] == 0x20, JOINING_SPACE, LAST_WHITE)
    low = points < 0x80
    kinds[low & np.isin(points, [ord(c) for c in "stmd"])] = ENDING
    pair = ((points == ord("r")) | (points == ord("v"))) & (following == ord("e"))
    pair |= (points == ord("l")) & (following == ord("l"))
    kinds[pair & ~last] = LEADING
    kinds[first[first < n]] += 9

    after, starts, product = _functions()
    rows = -(-n // SCAN_WIDTH)
    steps = np.full(rows * SCAN_WIDTH, 18, np.uint8)
    steps[:n] = kinds
    steps = np.ascontiguousarray(steps.reshape(rows, SCAN_WIDTH).T).astype(np.intp)
    whole, size = steps[0], len(product)
    flat = product.ravel()
    for column in steps[1:]:
        whole = flat[whole * size + column].astype(np.intp)
    state, table, entry = FRESH, after.tolist(), []
    for f in whole.tolist():
        entry.append(state)
        state = table[f][state]
    states = np.array(entry, np.intp)
    after, starts = after.ravel(), starts.ravel()
    out = np.empty((SCAN_WIDTH, rows), bool)
    for k, column in enumerate(steps):
        at = column * 8 + states
        out[k] = starts[at]
        states = after[at].astype(np.intp)
    return out.T.ravel()[:n]


class Vocabulary:
    """Pair merging by a byte-level vocabulary, the bytes of its tokens, and the cache of merged pieces."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.merge = tiktoken.Encoding("piece", pat_str="(?s:.+)", mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.pieces: dict[bytes, int] = {}
        self.piece_bytes = 0
        self.tokens = array("i")
        self.stops = array("q", [0])

    def _add(self, piece: bytes) -> int:
        number = self.pieces[piece] = len(self.pieces)
        self.piece_bytes += len(piece)
        self.tokens.extend(self.merge(piece.decode()))
        self.stops.append(len(self.tokens))
        return number

    def encode(self, raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the pieces that start at these bytes, and the number of tokens of each piece."""
        data, ends = raw.tobytes(), np.append(starts[1:], len(raw))
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for at in range(0, len(starts), PIECES_AT_ONCE):
            if len(self.pieces) > CACHE_PIECES or self.piece_bytes > CACHE_BYTES:
                self._forget()
            part = slice(at, at + PIECES_AT_ONCE)
            pieces = [data[a:b] for a, b in zip(starts[part].tolist(), ends[part].tolist(), strict=True)]
            which = np.fromiter(map(self.pieces.get, pieces, repeat(-1)), np.int64, len(pieces))
            for k in np.flatnonzero(which < 0).tolist():
                known = self.pieces.get(pieces[k])
                which[k] = self._add(pieces[k]) if known is None else known
            stops = np.array(self.stops)
            begins, lengths = stops[which], stops[which + 1] - stops[which]
            ids.append(np.array(self.tokens)[spans(begins, lengths)])
            counts.append(lengths)
        return np.concatenate(ids), np.concatenate(counts)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bytes of the tokens; ends: where the bytes of each token end."""
        out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
        lengths = self.lengths[ids]
        out[spans(ends - lengths, lengths)] = self.data[spans(self.begins[ids], lengths)]
        return out


def spans(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions begin, begin + 1, ... of many spans, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(begins - before, lengths) + np.arange(int(lengths.sum()))


@lru_cache(maxsize=2)
def vocabulary(path: str | None) -> Vocabulary:
    """The vocabulary of a rank file, kept by each Python worker."""
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def encode_texts(texts: pa.Array, path: str | None = None) -> Iterator[tuple[int, int, pa.Array, pa.Array]]:
    """(first row, end row, token ids, token end offsets) for slices of a text column."""
    words = vocabulary(path)
    for row, stop, raw, ends in text_slices(texts, TEXT_BYTES):
        points = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((raw & 0xC0) != 0x80)
        first = np.searchsorted(at, ends[:-1])
        starts = at[piece_starts(points, first)]
        ids, counts = words.encode(raw, starts) if len(starts) else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        token_ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, ends)]
        offsets = pa.array(token_ends, pa.int32())
        byte_ends = np.cumsum(words.lengths[ids]) - np.repeat(ends[:-1], np.diff(token_ends))
        yield (row, stop, pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
               pa.ListArray.from_arrays(offsets, pa.array(byte_ends, pa.int32())))


def encode(docs: DataFrame, path: str | None = None, text: str = "text") -> DataFrame:
    """Replace the text column by its tokens: ids and ends (both array<int>).

    ``ends`` holds the offset in the text's UTF-8 bytes where each token ends.
    path: a rank file that every worker can read; by default the multilingual
    one in the folder TOKENIZER_DIR.  Strings that look like special tokens are
    ordinary text.  A null or empty text gives empty arrays; other columns,
    repeated rows and empty tables pass through, except columns that are
    themselves named ids or ends, which are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "ids", "ends")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, ids, ends in encode_texts(batch[text], path):
                part = batch.slice(row, stop - row)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), ids, ends], names=[*kept, "ids", "ends"])

    inputs = docs.select(*kept, F.col(text).cast("string").alias(text))
    schema = inputs.select(*kept, F.lit(None).cast("array<int>").alias("ids"),
                           F.lit(None).cast("array<int>").alias("ends")).schema
    return inputs.mapInArrow(run, schema)


def decode_texts(ids: pa.ListArray, ends: pa.ListArray, path: str | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of about ``SLICE_BYTES`` decoded bytes."""
    words = vocabulary(path)
    tokens = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    flat, stops = ids.flatten().to_numpy(), ends.flatten().to_numpy()
    sizes = np.where(np.diff(tokens) > 0, np.append(stops, 0)[tokens[1:] - 1], 0)
    begins = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    row = 0
    while row < len(ids):
        stop = max(row + 1, int(np.searchsorted(begins, begins[row] + SLICE_BYTES, side="right")) - 1)
        part, offsets = slice(tokens[row], tokens[stop]), begins[row:stop + 1] - begins[row]
        yield row, stop, words.decode(flat[part], stops[part] + np.repeat(offsets[:-1], np.diff(tokens[row:stop + 1]))), offsets
        row = stop


def decode(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """Replace ids and ends by ``decoded``, the bytes (binary) that the tokens stand for."""
    kept = [c for c in tokens.columns if c not in ("ids", "ends", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, out, offsets in decode_texts(batch["ids"], batch["ends"], path):
                decoded = pa.Array.from_buffers(pa.large_binary(), stop - row, [None, pa.py_buffer(offsets), pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(row, stop - row) for c in kept), decoded.cast(pa.binary())],
                                                 names=[*kept, "decoded"])

    schema = tokens.select(*kept, F.lit(None).cast("binary").alias("decoded")).schema
    return tokens.mapInArrow(run, schema)


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every text and return checksums of both results.

    Per row: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256 (of the decoded bytes), to compare two tokenizer set-ups
    or to prove that decoding returns the text.  Tokens never leave the worker, and
    a worker holds those of one slice of texts at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, ids, ends in encode_texts(batch["text"], path):
                listed = [sha256(",".join(map(str, ids[k].values.to_numpy().tolist())).encode()).hexdigest() for k in range(len(ids))]
                decoded = [sha256(out[a:b]).hexdigest() for _, _, out, offsets in decode_texts(ids, ends, path)
                           for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), ids.value_lengths().cast(pa.int64()), pa.array(listed, pa.string()),
                     pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select("doc_id", F.col("text").cast("string"))
    shape = rows.select("doc_id", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("n_tokens", "long"), ("ids_sha256", "string"), ("decoded_sha256", "string"))]).schema
    return rows.mapInArrow(run, shape)
