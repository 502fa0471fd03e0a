"""Sampled SentencePiece segmentations by forward filtering and backward sampling.

The lattice of a text holds every vocabulary piece at every place it fits.
A forward pass sums the weights of all segmentations up to each place, and a
backward pass draws pieces from the end in proportion to those sums, so a
segmentation comes up with its exact probability.  Pieces never run across the
start of a word, so the lattice falls apart into words, and each distinct word
is filtered once.  Random numbers come from the row's key and the place in the
text, so a row is segmented alike wherever and whenever it is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.llm.common import fresh

#: Spaces belong to the word they precede; line breaks stand alone.
WORD = re.compile(r" *[^ \n]+|\n| +")
#: Characters handled at once.
CHUNK = 1_500_000


def spellings(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Return the bytes that each piece stands for; control pieces stand for nothing."""
    silent = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(model.vocab_size())]
    text = [b"" if s else model.id_to_piece(i).replace("▁", " ").encode() for i, s in enumerate(silent)]
    for b in range(256):
        text[model.piece_to_id(f"<0x{b:02X}>")] = bytes([b])
    return text


class PieceVocabulary:
    """Pieces of a SentencePiece model as a trie, with weights for sampling.

    Pieces of merge-based models have ranks for scores; their weights fall as
    one over the rank, as word frequencies do.  ``sharpness`` raises weights to
    a power: high values favour the likeliest segmentation.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.text = spellings(model)
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special = [not t or model.is_byte(i) for i, t in enumerate(self.text)]
        nodes: dict[tuple[int, int], int] = {}
        ends: dict[int, int] = {}
        for i in range(size):
            node = 0
            for c in "" if special[i] else self.text[i].decode():
                node = nodes.setdefault((node, ord(c)), len(nodes) + 1)
            if node:
                ends[node] = i
        keys = np.array([(node << 21) + c for node, c in nodes], np.int64)
        order = np.argsort(keys)
        self.keys, self.next = keys[order], np.array(list(nodes.values()))[order]
        self.piece = np.full(len(nodes) + 1, -1, np.int64)
        self.piece[list(ends)] = list(ends.values())
        self.log_weight = sharpness * -np.log(10.0 - np.array([0.0 if s else model.get_score(i) for i, s in enumerate(special)]))
        self.fallback = sharpness * -np.log(10.0 + size)

    def edges(self, codes: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return start, end and piece of all matches; ``stop`` is where the word around each place ends.

        A single character that is no piece is an edge with its code point
        less 2**32, to be spelt in bytes.
        """
        start = np.arange(len(codes))
        node = np.zeros(len(codes), np.int64)
        at, found = start, []
        alone = np.ones(len(codes), bool)
        while len(start):
            key = (node << 21) + codes[at]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[place] == key
            start, at, node = start[known], at[known] + 1, self.next[place[known]]
            piece = self.piece[node]
            whole = piece >= 0
            found.append((start[whole], at[whole], piece[whole]))
            alone[start[whole & (at == start + 1)]] = False
            more = at < stop[start]
            start, at, node = start[more], at[more], node[more]
        alone = np.flatnonzero(alone)
        found.append((alone, alone + 1, codes[alone] - 2**32))
        return tuple(np.concatenate(x) for x in zip(*found))


def filter_words(words: list[str], vocabulary: PieceVocabulary):
    """Forward pass over all words at once.

    A word falls apart further wherever no piece runs across, so that long
    words such as encoded data are many short parts.  Returns each word's number
    of parts, each part's first place and size, and for each place that edges end
    on (places run from a part's first to its last character) the bounds of
    these edges, with their lengths, pieces and cumulative chances.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    first = np.cumsum(sizes) - sizes
    start, end, piece = vocabulary.edges(codes, np.repeat(first + sizes, sizes))
    opening, closing = (np.bincount(x, minlength=len(codes) + 1) for x in (start + 1, end))
    part = np.flatnonzero(np.cumsum(opening - closing)[:-1] == 0)
    parts = np.diff(np.searchsorted(part, np.append(first, len(codes))))
    sizes = np.diff(np.append(part, len(codes)))
    part_start = np.repeat(part, sizes)
    place = end - 1
    step = place - part_start[place]
    order = np.lexsort((place, step))
    start, end, piece, place, step = start[order], end[order], piece[order], place[order], step[order]
    weight = np.where(piece >= 0, vocabulary.log_weight[np.maximum(piece, 0)], vocabulary.fallback)
    new = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    low = np.zeros(len(codes), np.int64)
    high = np.zeros(len(codes), np.int64)
    low[place[new]], high[place[new]] = new, np.append(new[1:], len(place))
    sums = np.zeros(len(codes) + 1)  # log of all segmentations up to a place; the last stands for the empty one
    before = np.where(start == part_start[place], len(codes), start - 1)
    chance = np.empty(len(place))
    bounds = np.searchsorted(step, np.arange(step[-1] + 2)) if len(step) else [0]
    for a, b in zip(bounds, bounds[1:]):
        group = new[np.searchsorted(new, a) : np.searchsorted(new, b)] - a
        value = sums[before[a:b]] + weight[a:b]
        most = np.maximum.reduceat(value, group)
        counts = np.diff(np.append(group, b - a))
        share = np.exp(value - np.repeat(most, counts))
        total = np.add.reduceat(share, group)
        running = np.cumsum(share)
        running -= np.repeat(running[group] - share[group], counts)
        chance[a:b] = running / np.repeat(total, counts)
        sums[place[a + group]] = most + np.log(total)
    return parts, part, sizes, low, high, (end - start).astype(np.int64), piece, chance


def _uniform(seed: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Random numbers in [0, 1) from a seed and a draw's number (SplitMix64)."""
    x = seed + (draw.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def sample_pieces(texts: list[str], seeds: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled pieces of all texts in one array, and the number for each text."""
    known: dict[str, int] = {}
    found = [[known.setdefault(w, len(known)) for w in WORD.findall(" " + t)] if t else [] for t in texts]
    per_text = np.fromiter(map(len, found), np.int64, len(found))
    word = np.fromiter((w for f in found for w in f), np.int64, int(per_text.sum()))
    del found
    if not len(word):
        return np.empty(0, np.int32), per_text
    parts, first, sizes, low, high, length, piece, chance = filter_words(list(known), vocabulary)
    # From here on, words are replaced by their parts.
    counts, ends = parts[word], np.append(0, np.cumsum(parts[word]))
    part = np.repeat((np.cumsum(parts) - parts)[word] - ends[:-1], counts) + np.arange(ends[-1])
    per_text = np.diff(ends[np.append(0, np.cumsum(per_text))])
    seed = np.repeat(seeds.view(np.uint64), per_text)
    draw = np.cumsum(sizes[part])
    draw -= np.repeat(np.append(0, draw)[np.cumsum(per_text) - per_text], per_text)
    active, at = np.arange(len(part)), first[part] + sizes[part] - 1
    steps, counts = [], np.zeros(len(part), np.int64)
    while len(active):
        edge, last = low[at], high[at] - 1
        pick = _uniform(seed[active], draw[active] - (first[part[active]] + sizes[part[active]] - 1 - at))
        loose = np.flatnonzero((edge < last) & (pick >= chance[edge]))
        while len(loose):
            edge[loose] += 1
            loose = loose[(edge[loose] < last[loose]) & (pick[loose] >= chance[edge[loose]])]
        steps.append((active, piece[edge]))
        counts[active] += 1
        at = at - length[edge]
        more = at >= first[part[active]]
        active, at = active[more], at[more]
    ends = np.cumsum(counts)
    result = np.empty(ends[-1], np.int64)
    for k, (where, ids) in enumerate(steps):
        result[ends[where] - 1 - k] = ids
    text_ends = np.append(0, ends)[np.cumsum(per_text)]
    spelt = np.flatnonzero(result < 0)
    if len(spelt):
        parts = [vocabulary.byte[list(chr(c).encode("utf-8", "surrogatepass"))] for c in (result[spelt] + 2**32).tolist()]
        repeats = np.ones(len(result), np.int64)
        repeats[spelt] = [len(p) for p in parts]
        moved = np.append(0, np.cumsum(repeats))
        result = np.repeat(result, repeats)
        result[result < 0] = np.concatenate(parts)
        text_ends = moved[text_ends]
    return result.astype(np.int32), np.diff(np.append(0, text_ends))


def encode_sampled(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """Return ``docs`` with the column ``pieces``, one sampled segmentation of each text.

    The same key, text and ``seed`` give the same pieces.  A null text has null
    pieces and an empty text none.  If ``docs`` has a column ``pieces``, the
    new one gets a trailing underscore.
    """
    name, source = fresh(docs, "pieces"), fresh(docs, "row_seed")
    at = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceVocabulary(model, sharpness)
        for batch in batches:
            texts, seeds = batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_numpy()
            first, held = 0, 0
            for i, t in enumerate(texts):
                held += len(t or "")
                if held < CHUNK and i < len(texts) - 1:
                    continue
                ids, counts = sample_pieces([t or "" for t in texts[first : i + 1]], seeds[first : i + 1], vocabulary)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids),
                    mask=pa.array([t is None for t in texts[first : i + 1]]),
                )
                part = batch.slice(first, i + 1 - first)
                yield pa.record_batch([*part.columns[:-1], lists], schema.names)
                first, held = i + 1, 0

    return docs.withColumn(source, F.xxhash64(F.lit(seed), key)).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: str, pieces: str = "pieces") -> DataFrame:
    """Return ``encoded`` with the column ``decoded``, the exact text that the pieces spell.

    Null pieces give a null text.  If there is a column ``decoded``, the new
    one gets a trailing underscore.
    """
    name = fresh(encoded, "decoded")
    at = encoded.columns.index(pieces)
    schema = T.StructType([*encoded.schema.fields, T.StructField(name, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = spellings(sentencepiece.SentencePieceProcessor(model_file=model))
        for batch in batches:
            column = batch.column(at)
            texts = [None if not ids.is_valid else b"".join([spelling[i] for i in ids.values.to_numpy().tolist()])[1:].decode("utf-8", "surrogatepass") for ids in column]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return encoded.mapInArrow(decode, schema)
