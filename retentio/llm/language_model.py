"""A maximum-entropy language model with hashed features, and a counted unigram model beside it.

The probability of a word is that of its class, given the words before it,
times that of the word within its class.  Classes hold words of similar
frequency and equal total weight; one class is for rare and unknown words, one
for the end of a text.  The class layer is a softmax over hashed features of
the context (previous word, previous two, the one before the previous); it is
trained by gradient steps in all tasks at once, whose results are averaged.

The word layer refines this with the same three contexts.  For a single context
the best weights are the counts of the words that followed it, so all contexts
and all words after them are counted.  Each context's counts are smoothed with
the probability from the context before it in the order skipped word, previous
word, previous two.

These counts would be many times as large as the texts, so no table of them is
stored.  Texts are scored in groups that are stored with their words numbered.
One kind of count after the other, the groups send what they have of it to the
parts of the key range, where it is added up, and get the sums back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from retentio.llm.bag_minhash import shingles
from retentio.llm.common import text_of
from retentio.session import materialize, short_lived_shuffles

CLASSES = 32
#: Rows of the class layer's hashed weight table; with CLASSES it sets the size of what tasks send and receive.
BUCKETS = 1 << 15
#: Words with an id of their own; all others are rare, whatever the size of the corpus.
FREQUENT = 100_000
STEP = 16_384
#: Tokens per gradient step.
STRIDE = 2048
_PART = 1024
#: Bytes of text that are counted and scored together.
GROUP_BYTES = 3_000_000
#: Training tokens per part of the key range; the number of parts follows from it.
PART_TOKENS = 500_000
#: Bits of a context's key that are kept within its part.  Among a million keys one in a million is taken for another.
KEY_BITS = 40
RARE, START = 0, 1
#: For each byte: the same with A-Z in lower case, and whether it belongs to a word.
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IN_WORD = np.array([bytes([b]).strip() != b"" for b in range(256)])


def _groups(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about GROUP_BYTES in the column ``text``."""
    group = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False), dtype=np.int64) // GROUP_BYTES
    first = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    for a, b in zip(first, [*first[1:], batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def _numbered(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """(distinct words, number of each text's words among them, token count per text).

    Words are runs without ASCII white space, with A-Z in lower case; the end of a text is a token too.
    """
    ends = np.concatenate(([0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)))
    data = np.frombuffer("".join(texts.to_pylist()).encode("utf-8", "replace"), np.uint8)
    inside = _IN_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = ends[:-1][np.diff(ends) > 0]
    starts[first] = inside[first]
    starts = np.flatnonzero(starts)
    # Without the white space each word ends where the next one starts.
    letters = np.cumsum(inside, dtype=np.int32)
    offsets = np.append(letters[starts] - 1, letters[-1:] if len(starts) else 0).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64), np.diff(np.searchsorted(starts, ends)) + 1


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in _groups(batch, 0):
            words, number, _ = _numbered(some.column(0))
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(number, minlength=len(words)))], ["word", "n"])


class Vocabulary:
    """Frequent words with their counts and classes, and the totals of the training texts."""

    def __init__(self, words: list[bytes], counts: list[int], texts: int, tokens: int, distinct: int):
        #: The frequent words; their ids start at 2.
        self.words = pa.array(words, pa.binary())
        self.counts = np.array([0, 0, *counts], np.int64)
        self.texts, self.tokens, self.distinct = texts, tokens, distinct
        mass = np.cumsum(self.counts[2:])
        middle = np.floor((mass - self.counts[2:] / 2) * (CLASSES - 2) / max(mass[-1] if len(mass) else 1, 1)).astype(np.int64)
        #: Class of each id: 0 rare words, 1 the end of a text, then the frequent ones.
        self.classes = np.concatenate(([0, 1], 2 + middle))
        totals = np.bincount(self.classes, self.counts, CLASSES)
        self.within = np.log10(np.maximum(self.counts, 1) / np.maximum(totals[self.classes], 1))
        self.within[:2] = 0.0
        self.rare_tokens, self.rare_words = tokens - texts - int(self.counts.sum()), distinct - (texts > 0) - len(words)


def _examples(values: np.ndarray, number: np.ndarray, sizes: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """(values of all tokens with two ``start`` before each text, places of the predicted tokens).

    ``values`` has one for each distinct word.  The end of a text is predicted
    as ``start``; as an id this is START, whose class is that of the end.
    """
    at = np.arange(sizes.sum()) + np.repeat(2 * np.arange(1, len(sizes) + 1), sizes)
    flat = np.full(len(at) + 2 * len(sizes), start, values.dtype)
    flat[np.delete(at, np.cumsum(sizes) - 1)] = values[number]
    return flat, at


def _ids(words: pa.BinaryArray, frequent: pa.BinaryArray) -> np.ndarray:
    return pc.fill_null(pc.add(pc.index_in(words, frequent), 2), RARE).to_numpy().astype(np.int64)


def _features(flat: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Rows of the weights for each token's contexts; row 0 is for all tokens."""
    one, two = flat[at - 1], flat[at - 2]
    spread = lambda x: ((x * 0x9E3779B1 & (1 << 40) - 1) >> 13) % (BUCKETS - 1) + 1
    return [spread(one + 7), spread(two + 5_000_011), spread(one * 1_000_003 + two + 90_000_049)]


def _weighed(weights: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """exp of the classes' summed weights, one row per token."""
    z = weights.take(features[0], axis=0)
    for f in features[1:]:
        z += weights.take(f, axis=0)
    z += weights[0]
    return np.exp(np.clip(z, -80, 80, out=z), out=z)


def _slopes(error: np.ndarray, features: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows of the weights, sum of the errors of the tokens that use each)."""
    yield np.zeros(1, np.int64), error.sum(axis=0, keepdims=True)
    pairs = error.view(np.complex64)  # two classes are added at a time
    for f in features:
        short = f.astype(np.uint16)
        order = np.argsort(short, kind="stable")
        ordered = short[order]
        first = np.concatenate(([0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1))
        yield ordered[first].astype(np.int64), np.add.reduceat(pairs.take(order, axis=0), first, axis=0).view(np.float32)


def _train(frequent: pa.BinaryArray, classes: np.ndarray, weights: np.ndarray, rate: float):
    """Gradient steps over a task's texts from the common weights; gives back how far they moved."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares, seen = weights.astype(np.float32), np.full(weights.shape, 1e-6, np.float32), 0
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                words, number, sizes = _numbered(batch.column(0).slice(begin, 500))
                flat, at = _examples(_ids(words, frequent), number, sizes, START)
                target = classes[flat[at]]
                for start in range(0, len(at), STRIDE):
                    place = at[start : start + STRIDE]
                    features = _features(flat, place)
                    error = _weighed(own, features)
                    error /= error.sum(axis=1, keepdims=True)
                    error[np.arange(len(place)), target[start : start + STRIDE]] -= 1
                    for rows, slope in _slopes(error, features):
                        square = squares.take(rows, axis=0) + slope**2
                        squares[rows] = square
                        own[rows] = own.take(rows, axis=0) - rate * slope / np.sqrt(square)
                    seen += len(place)
        if seen:
            moved = (own - weights).astype(np.float16).reshape(BUCKETS // _PART, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(moved)), pa.int32()), pa.array([seen] * len(moved), pa.int64()), pa.array([x.tobytes() for x in moved], pa.binary())],
                ["part", "n", "moved"])
    return run


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean movement of each part of the weights, one addition at a time."""
    sums: dict[int, list] = {}
    for batch in batches:
        for part, n, moved in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            have = sums.setdefault(part, [0, 0.0])
            have[0] += n
            have[1] = have[1] + n * np.frombuffer(moved, np.float16).astype(np.float64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([(s / n).astype(np.float32).tobytes() for n, s in sums.values()], pa.binary())], ["part", "moved"])


#: What is counted of each token, in the order of the steps that do it: the word and the skipped word before it,
#: the word after the skipped word, after the previous word, and after the previous two.
STATISTICS = ((0, 1), (2,), (3,), (4,))


def _keys(kind: int, flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Keys of one kind of count for each token, from word hashes in which START is 0."""
    word, odd, other = flat[at], np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
    if kind == 0:
        return word
    if kind == 1:
        return ~flat[at - 2]
    if kind == 2:
        return flat[at - 2] * other + word
    if kind == 3:
        return flat[at - 1] * odd + word
    return flat[at - 2] * other + flat[at - 1] * odd + word


def _packed(n: np.ndarray) -> bytes:
    """Numbers from 0 in as many bytes each as the largest needs; all first bytes are compressed together, then all second ones."""
    width = max(1, -(-int(n.max(initial=0)).bit_length() // 8))
    planes = n.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    blobs = [pa.compress(p.tobytes(), "zstd", asbytes=True) for p in planes]
    return np.array([len(n), width, *map(len, blobs)], "<u4").tobytes() + b"".join(blobs)


def _unpacked(blob: bytes) -> np.ndarray:
    n, width = np.frombuffer(blob, "<u4", 2).tolist()
    wide, at = np.zeros((n, 8), np.uint8), 8 + 4 * width
    for i, size in enumerate(np.frombuffer(blob, "<u4", width, 8).tolist()):
        wide[:, i] = np.frombuffer(pa.decompress(blob[at : at + size], n, "zstd"), np.uint8)
        at += size
    return wide.view("<u8")[:, 0]


def _packed_keys(keys: np.ndarray, bits: int, kept: int) -> bytes:
    """Sorted keys of one part, as the steps between them.

    Of each key the ``kept`` bits after those that name the part are kept.  A
    part has the same size in every corpus, so KEY_BITS tell its keys apart in
    all of them.
    """
    return _packed(np.diff(keys << np.uint64(bits) >> np.uint64(64 - kept), prepend=np.uint64(0)))


def _dealt(keys: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(part, start, end) for the stretches of sorted ``keys`` whose first ``bits`` bits are equal."""
    parts = (keys >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(parts, prepend=-1))
    return list(zip(parts[first].tolist(), first.tolist(), [*first[1:].tolist(), len(keys)], strict=True))


def _order(keys: np.ndarray) -> np.ndarray:
    """Places of ``keys`` in ascending order, equal ones in the order they came in.

    Sorting the leading bits together with the places is several times faster
    than ``argsort``, which is left for keys that differ only in their last bits.
    """
    bits, unused = np.uint64(len(keys).bit_length()), np.uint64(64 - int(keys.max(initial=0)).bit_length())
    place = np.sort(keys << unused >> bits << bits | np.arange(len(keys), dtype=np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))
    place = place.astype(np.int64)
    ordered = keys[place]
    return np.argsort(keys, kind="stable") if (ordered[1:] < ordered[:-1]).any() else place


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
    return keys[first], np.diff(first, append=len(keys))


def _ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each key its number among the distinct keys in ascending order; ``order`` is that of ``_order``."""
    ranks, ordered = np.empty(len(keys), np.int64), keys[order]
    ranks[order] = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1]))[: len(keys)])
    return ranks


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(c[i].as_py() for c in batch.columns)


class LanguageModel:
    """What ``fit`` learned: the vocabulary and the class weights, and the training texts, whose contexts are counted when texts are scored."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray, texts: DataFrame):
        self.vocabulary, self.weights, self.texts = vocabulary, weights, texts


def fit(docs: DataFrame, text: str = "text", rounds: int = 2, rate: float = 0.1) -> LanguageModel:
    """Count the words of ``docs`` and train the class layer on all of its texts.

    Each text is used once: the texts are split into ``rounds`` parts, and the
    tasks' weights are averaged after each.
    """
    texts = docs.select(text_of(text).alias("text"))
    with short_lived_shuffles(docs.sparkSession):
        counts = materialize(texts.mapInArrow(_counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
        n_texts = texts.count()
        words, tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        # Only counts are compared to find the last frequent word, so that no task sends words in vain.
        least = counts.select("n").orderBy(F.desc("n")).limit(FREQUENT).agg(F.min("n")).first()[0]
        top = counts.where(F.col("n") >= (least or 0)).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
        vocabulary = Vocabulary([bytes(r.word) for r in top], [r.n for r in top], n_texts, tokens + n_texts, words + (n_texts > 0))
        weights = np.zeros((BUCKETS, CLASSES), np.float32)
        share = F.pmod(F.xxhash64("text", F.lit(3)), F.lit(rounds))
        for turn in range(rounds):
            moved = texts.where(share == turn).mapInArrow(_train(vocabulary.words, vocabulary.classes, weights, rate), "part int, n bigint, moved binary")
            mean = moved.repartition(BUCKETS // _PART, "part").mapInArrow(_averaged, "part int, moved binary")
            for part, value in mean.collect():  # as large as the weights
                weights[part * _PART : (part + 1) * _PART] += np.frombuffer(value, np.float32).reshape(_PART, CLASSES)
    return LanguageModel(vocabulary, weights, texts)


def _hashes(words: np.ndarray, known: np.ndarray, rare: bytes) -> np.ndarray:
    """Hash of each word: from its id in ``words`` by the frequent words' hashes ``known``, those of rare words from ``rare``."""
    hashes = known[np.maximum(words - 2, 0)] if len(known) else np.zeros(len(words), np.uint64)
    hashes[words == RARE] = np.frombuffer(rare, np.uint64)
    return hashes


def _stored(frequent: pa.BinaryArray, schema: pa.Schema):
    """One row per group of texts: ids of its distinct words, the most used ones first, hashes of the rare ones, and the number of each word among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            for some in _groups(batch, 1):
                words, number, sizes = _numbered(some.column(1))
                order = np.argsort(-np.bincount(number, minlength=len(words)), kind="stable")
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                words = words.take(pa.array(order))
                ids = _ids(words, frequent)
                yield pa.RecordBatch.from_pylist([{
                    "group": group, "step": -1, "part": 0, "n": _packed(rank[number]), "hashes": shingles(words.filter(pa.array(ids == RARE)).to_pylist(), 1).tobytes(),
                    "words": _packed(ids), "sizes": sizes.tolist(), "ids": some.column(0).to_pylist(),
                    "trained": some.column(2).to_pylist(), "wanted": some.column(3).to_pylist(),
                }], schema)
                group += 1
    return run


def _own_keys(known: np.ndarray, step: int, bits: int, kept: int):
    """For each group of texts one row per part: the keys of this step, and how often its training texts have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, n, rare, words, sizes, trained in _rows(batches):
            sizes = np.array(sizes, np.int64)
            flat, at = _examples(_hashes(_unpacked(words).astype(np.int64), known, rare), _unpacked(n).astype(np.int64), sizes, 0)
            every = [_keys(kind, flat, at) for kind in STATISTICS[step]]
            counted = np.repeat(np.array(trained, bool), sizes)
            (keys, _), (seen, times) = _distinct(np.concatenate(every)), _distinct(np.concatenate([k[counted] for k in every]))
            own = np.zeros(len(keys), np.int64)
            own[np.searchsorted(keys, seen)] = times
            parts = _dealt(keys, bits)
            yield pa.RecordBatch.from_pydict({
                "part": [p for p, _, _ in parts], "group": [group] * len(parts),
                "keys": [_packed_keys(keys[a:b], bits, kept) for _, a, b in parts], "n": [_packed(own[a:b]) for _, a, b in parts]})
    return run


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group's keys in a part their counts in all groups; rows come in the order of their parts."""
    for part, rows in groupby(_rows(batches), lambda r: r[0]):
        _, groups, keys, n = zip(*rows, strict=True)
        keys = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in keys]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        keys = np.concatenate(keys)
        ranks = _ranks(keys, _order(keys))
        total = np.bincount(ranks, np.concatenate([_unpacked(x) for x in n])).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"group": groups, "part": [part] * len(groups), "n": [_packed(total[r]) for r in np.split(ranks, ends)]})


def _refined(logs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 of the class layer's probabilities (``logs``) after the counts of each context and of the word after it.

    Beside a context seen n times, the probability it refines weighs as much as
    4 * n ** 0.9 sightings: the best of the powers tried on held-out web texts.
    """
    chance = 10.0 ** logs
    for context, both in zip(counts[::2], counts[1::2], strict=True):
        prior = 4 * np.maximum(context, 1) ** 0.9
        chance = (both + prior * chance) / (context + prior)
    return np.log10(chance)


def _own_counts(places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each key (a number per row and token) occurs in the token's own text."""
    return np.stack([_times_in_text(row, sizes, _order(row.astype(np.uint64))) for row in places])


def _times_in_text(keys: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    text, own, ordered = np.repeat(np.arange(len(sizes)), sizes)[order], np.empty(len(keys), np.int64), keys[order]
    first = np.flatnonzero(np.concatenate(([True], (ordered[1:] != ordered[:-1]) | (text[1:] != text[:-1]))))
    n = np.diff(first, append=len(keys))
    own[order] = np.repeat(n, n)
    return own


def _scored(vocabulary: Vocabulary, known_hashes: np.ndarray, weights: np.ndarray, schema: pa.Schema):
    """Per text: tokens, known ones, and both log10 probabilities, from rows in the order of groups: the words first, then their counts."""
    classes, within = vocabulary.classes, vocabulary.within
    total, rare_total = np.log10(vocabulary.tokens + vocabulary.distinct + 1), np.log10(vocabulary.rare_tokens + vocabulary.rare_words + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), lambda r: r[0]):
            _, _, _, number, rare, words, sizes, ids, trained, wanted = next(rows)
            answers = {step: np.concatenate([_unpacked(r[3]) for r in some]).astype(np.int64) for step, some in groupby(rows, lambda r: r[1])}
            if not any(wanted):
                continue
            sizes, number, words = np.array(sizes, np.int64), _unpacked(number).astype(np.int64), _unpacked(words).astype(np.int64)
            first, own = np.cumsum(sizes) - sizes, np.repeat(np.array(trained, np.int64), sizes)
            flat, at = _examples(_hashes(words, known_hashes, rare), number, sizes, 0)
            found = []
            for step, kinds in enumerate(STATISTICS):
                keys = np.concatenate([_keys(kind, flat, at) for kind in kinds])
                order = _order(keys)
                counts = answers[step][_ranks(keys, order)]
                if step == 0:
                    known = counts[: len(at)]
                # A text that was counted must not vouch for itself.
                counts = counts - _times_in_text(keys, np.tile(sizes, len(kinds)), order) * np.tile(own, len(kinds))
                found += np.split(counts, len(kinds))
            word, skipped, after_skipped, after_one, after_two = found
            # A context is the word, or the pair, that ends one token earlier; the start of a text is as frequent as its end.
            before = np.arange(len(at)) - 1
            before[first] = first + sizes - 1
            one, two = word[before], after_one[before]
            two[first] = one[first]

            flat, at = _examples(words, number, sizes, START)
            token, logs = flat[at], np.empty(len(at))
            for i in range(0, len(at), STEP):
                chance = _weighed(weights, _features(flat, at[i : i + STEP]))
                logs[i : i + STEP] = np.log10(np.maximum(chance[np.arange(len(chance)), classes[token[i : i + STEP]]] / chance.sum(axis=1), 1e-30))
            logs += np.where(token == RARE, np.log10(word + 1.0) - rare_total, within[token])
            refined = _refined(logs, np.stack([skipped, after_skipped, one, after_one, two, after_two]))
            sums = [sizes, np.add.reduceat((known > 0).astype(np.int64), first), np.add.reduceat(np.log10(known + 1.0) - total, first), np.add.reduceat(refined, first)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, schema.field(0).type), *map(pa.array, sums)], schema=schema).filter(pa.array(wanted))
    return run


def score_texts(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text", trained: Column | None = None) -> DataFrame:
    """(``doc_id``, n_tokens, n_known, base_score, score) for every row of ``docs``.

    Tokens are the text's words and one end.  ``base_score`` is the sum of
    log10((c + 1) / (N + V + 1)) with the token's count c among the N training
    tokens, V of them distinct; ``score`` is the model's log10 probability of
    the text; ``n_known`` counts the tokens with c > 0.  NULL text counts as
    empty.

    ``trained`` marks the rows that the model was fitted on, all of which must be
    in ``docs``; they are counted along with the lookups.  Their own words are
    taken out of the counts behind ``score``, so that it says how likely a text is
    and not whether the model has seen it.  Without ``trained`` the model's
    training texts are read again.
    """
    vocabulary, spark = model.vocabulary, docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("id"), text_of(text).alias("text"),
                       (F.lit(False) if trained is None else F.coalesce(trained, F.lit(False))).alias("trained"), F.lit(True).alias("wanted"))
    id_type, arrow = rows.schema["id"].dataType.simpleString(), to_arrow_type(rows.schema["id"].dataType)
    if trained is None:
        rows = rows.union(model.texts.select(F.lit(None).cast(id_type), "text", F.lit(True), F.lit(False)))
    stored = pa.schema([
        ("group", pa.int64()), ("step", pa.int32()), ("part", pa.int64()), ("n", pa.binary()), ("hashes", pa.binary()), ("words", pa.binary()),
        ("sizes", pa.list_(pa.int64())), ("ids", pa.list_(arrow)), ("trained", pa.list_(pa.bool_())), ("wanted", pa.list_(pa.bool_()))])
    bits = max(4, (vocabulary.tokens // PART_TOKENS).bit_length())
    known = shingles(vocabulary.words.to_pylist(), 1)
    with short_lived_shuffles(spark):
        groups = materialize(rows.mapInArrow(
            _stored(vocabulary.words, stored),
            f"group bigint, step int, part bigint, n binary, hashes binary, words binary, sizes array<bigint>, ids array<{id_type}>, trained array<boolean>, wanted array<boolean>"))
        every = groups
        for step in range(len(STATISTICS)):
            # Counts of words are exact, so their keys are kept whole.
            own = groups.select("group", "n", "hashes", "words", "sizes", "trained").mapInArrow(
                _own_keys(known, step, bits, KEY_BITS if step else 64 - bits), "part bigint, group bigint, keys binary, n binary")
            sums = materialize(own.repartition("part").sortWithinPartitions("part").mapInArrow(_added_up, "group bigint, part bigint, n binary"))
            every = every.unionByName(sums.withColumn("step", F.lit(step)), allowMissingColumns=True)
    result = pa.schema([("id", arrow), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    return every.repartition("group").sortWithinPartitions("group", "step", "part").mapInArrow(
        _scored(vocabulary, known, model.weights, result), f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double",
    ).withColumnRenamed("id", doc_id)
