"""Removing passages that already stand in an earlier document, byte for byte.

A byte goes if a string of ``length`` bytes covers it that also starts in a
document with a smaller id.  Sorting every suffix of a corpus is out of reach,
so suffixes fall into buckets that are refined only where it matters:

1. Every string of ``length`` bytes is filed under the smallest of the 16-byte
   grams inside it.  Equal strings have the same smallest gram, wherever they
   stand, so only about every 18th position needs a bucket.
2. Buckets with grams of a single document are final: nothing in them repeats.
   The others are refined by the buckets at later offsets.  A string may begin at
   any of 35 places before its gram; for each of two ranges of these places,
   three grams at fixed offsets cover the bytes that all its strings share.
   Stretches that agree with another document in one such triple stay open.
3. A stretch whose open buckets hold nothing but copies of itself is settled by
   its digest: the earliest document keeps it.  Only the text of the others is
   sent, in the order of gram and document, to be compared.  There the identity
   of 16 bytes and that of the 16 bytes at a later offset give that of 32 bytes,
   and two of those that of the whole string.  A string that an earlier document
   has had is removed.  Of equal stretches in one batch of documents only the
   earliest is sent; the others are removed.

Between the steps bit maps of the open buckets go to the tasks.  They grow with the
number of buckets up to ``filter_bits`` places; when one fills up, more is passed on
than needed, and the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.bag_minhash import mix
from retentio.llm.common import same, text_of

GRAM = 16
#: Bytes of a text that are looked at together; the places fit into the low bits of a gram's hash.
PIECE = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
#: Places that a bit map has per bucket, at least half as many in the end.
SPARSE = 32
#: Ranges of beginnings, for each of which a bucket is refined.
RANGES = 2
#: Buckets that are counted apart per place of a bit map; more would hardly make the map any sharper.
APART = 256
#: Places of a bit map whose buckets are counted together.
RANGE = 1 << 18
#: Buckets of a range that are held before equal ones are put together.
HELD = 1 << 22
#: What is known of a bucket, as flags: its contents differ, several documents have it.
MIXED, SHARED = 1, 2
#: Stretches compared at a time.
STRETCHES = 5000
#: What happens to a stretch: its text is compared, its digest settles it, or it is gone.
COMPARE, SETTLE, GONE = range(3)


def grams(data: np.ndarray) -> np.ndarray:
    """Identity of the 16 bytes at each position."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return mix(eight[:-8] * np.uint64(0xD6E8FEB86659FD93) + eight[8:] * np.uint64(0x9E3779B97F4A7C15))


def strings(data: np.ndarray, length: int) -> np.ndarray:
    """Identity of the ``length`` bytes (32 to 64) at each position, by doubling the one of 16 bytes."""
    short = grams(data)
    double = mix(short[:-GRAM] ^ (short[GRAM:] * np.uint64(0xD1342543DE82EF95)))
    later = length - 2 * GRAM
    return mix(double[: len(double) - later] ^ (double[later:] * np.uint64(0xA24BAED4963EE407)))


def _blocks(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(start, ids, place, first, last) per block of a text: the strings that start at first..last have the gram at ``place`` as their smallest one."""
    for start in range(0, max(len(data) - length + 1, 0), PIECE):
        ids = grams(data[start : start + PIECE + length - 1])
        low = (ids & ~_PLACE) | np.arange(len(ids), dtype=np.uint64)
        span, size = length - GRAM + 1, 1
        while 2 * size <= span:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        low = np.minimum(low[: len(ids) - span + 1], low[span - size : span - size + len(ids) - span + 1])
        place = (low & _PLACE).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
        yield start, ids, place[first], first, np.concatenate((first[1:] - 1, [len(place) - 1]))


def _joined(found: list[tuple]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gram, first, last): the strings that start at first..last have ``gram`` as their smallest one."""
    none = (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    return _joined([none, *[(ids[place], first + start, last + start) for start, ids, place, first, last in _blocks(data, length)]])


def refined(
    length: int, ids: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray, wanted: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """(stretch, bucket): the refined buckets of those stretches of a block, by number, that are ``wanted``.

    Two equal strings agree in their gram and in the bucket of the range in which they begin.
    """
    before, found, asked = length - GRAM, [], np.flatnonzero(wanted)
    step = -(-(before + 1) // RANGES)
    shared = length - step + 1
    place = place[asked]
    nearest, farthest = place - last[asked], place - first[asked]
    for low in range(0, before + 1, step):
        inside = (nearest <= low + step - 1) & (farthest >= low)
        # From here on all strings of the range share ``shared`` bytes; three grams cover them.
        at = place[inside] - low
        bucket = ids[at]
        for offset in ((shared - GRAM) // 2, shared - GRAM):
            bucket = mix(bucket ^ (ids[np.minimum(at + offset, len(ids) - 1)] * np.uint64(0xD1342543DE82EF95)))
        found.append((asked[inside], mix(bucket + np.uint64(low))))
    return _joined(found)


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8"), np.uint8)


def _merged(key: np.ndarray, owner: np.ndarray, flags: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, flags, content), one of each per distinct key and in their order; the flags also tell whether owners and contents differ."""
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate((key[:1] == key[:1], key[1:] != key[:-1])))
    spread = lambda x: np.minimum.reduceat(x[order], first) != np.maximum.reduceat(x[order], first)
    flags = np.bitwise_or.reduceat(flags[order], first) | spread(owner) * SHARED | spread(content) * MIXED
    return key[first], flags, content[order][first]


def _binaries(data: np.ndarray, first: np.ndarray) -> pa.Array:
    """The rows of a table of bytes, as one binary value from each of the rows ``first`` to the next."""
    ends = (np.append(first, len(data)) * data.shape[1]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(data.tobytes())])


def _by_range(bucket: np.ndarray, owner: np.ndarray, content: np.ndarray | None, filter_bits: int) -> pa.RecordBatch:
    """The distinct buckets of some documents, one row per range of places.

    They are sorted and sent as the steps between them, which takes less than half the room of a row per bucket.
    """
    slot, apart = bucket & np.uint64(filter_bits - 1), bucket // np.uint64(filter_bits) % np.uint64(APART)
    alike = np.zeros(len(bucket), np.uint64)
    key, flags, first_content = _merged((slot * np.uint64(APART) + apart).view(np.int64), owner, alike.view(np.int64), alike if content is None else content)
    part, within = np.divmod(key, RANGE * APART)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    value = within * 4 + flags
    step = np.diff(value, prepend=0)
    step[first] = value[first]
    width = -(-int(step.max(initial=1)).bit_length() // 8)
    return pa.RecordBatch.from_arrays([
        pa.array(part[first].astype(np.int32)), pa.array(np.full(len(first), width, np.int8)),
        _binaries(step.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width], first),
        _binaries(first_content.view(np.uint8).reshape(-1, 8)[:, : 0 if content is None else 8], first),
    ], ["part", "width", "steps", "contents"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bit maps of each range of places: buckets that several documents have, and those of them whose contents differ."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for part, own in groupby(rows, lambda row: row[0]):
        held, size, most = [], 0, HELD
        for _, width, steps, contents in own:
            wide = np.zeros((len(steps) // width, 8), np.uint8)
            wide[:, :width] = np.frombuffer(steps, np.uint8).reshape(-1, width)
            value = np.cumsum(wide.view("<i8")[:, 0])
            held.append((value // 4, value % 4, np.frombuffer(contents, np.uint64) if contents else np.zeros(len(value), np.uint64)))
            size += len(value)
            if size > most:
                held = [_together(held)]
                size = len(held[0][0])
                most = max(HELD, 2 * size)
        key, flags, _ = _together(held)
        maps = []
        for wanted in (SHARED, SHARED | MIXED):
            bits = np.zeros(RANGE, bool)
            bits[key[flags & wanted == wanted] // APART] = True
            maps.append(pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary()))
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *maps], ["part", "shared", "mixed"])


def _together(held: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    key, flags, content = _joined(held)
    return _merged(key, np.repeat(np.arange(len(held)), [len(k) for k, _, _ in held]), flags, content)


def _grams_by_document(length: int, filter_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                own = [stretches(_bytes(x), length)[0] for x in batch.column(0).slice(start, 5000).to_pylist()]
                yield _by_range(np.concatenate(own), np.repeat(np.arange(len(own)), [len(x) for x in own]), None, filter_bits)
    return run


def _open(bits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Which buckets the bit map marks as shared by documents."""
    slot = buckets & np.uint64(len(bits) * 8 - 1)
    return bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1


def _open_stretches(text: str, length: int, bits: np.ndarray) -> tuple:
    """(gram, first, last, contents, stretch, bucket) of the stretches whose gram other documents have too."""
    raw = text.encode("utf-8")
    none = np.empty(0, np.int64)
    found, number = [(none.view(np.uint64), none, none, none, none.view(np.uint64))], 0
    for start, ids, place, first, last in _blocks(np.frombuffer(raw, np.uint8), length):
        gram = ids[place]
        wanted = _open(bits, gram)
        stretch, bucket = refined(length, ids, place, first, last, wanted)
        found.append((gram[wanted], first[wanted] + start, last[wanted] + start + length, (np.cumsum(wanted) - 1)[stretch] + number, bucket))
        number += len(found[-1][0])
    gram, first, last, stretch, bucket = (np.concatenate(x) for x in zip(*found, strict=True))
    content = [raw[a:b] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    return gram, first, last, content, stretch, bucket


def _digests(content: list[bytes]) -> np.ndarray:
    return np.array([int.from_bytes(hashlib.blake2b(c, digest_size=8).digest()) for c in content], np.uint64)


def _contents_by_document(length: int, bits: np.ndarray, filter_bits: int):
    """The refined buckets of each document, with a digest of what stands there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                own = []
                for i, text in enumerate(batch.column(0).slice(start, 5000).to_pylist()):
                    *_, content, stretch, bucket = _open_stretches(text, length, bits)
                    own.append((bucket, np.full(len(bucket), i), _digests(content)[stretch]))
                yield _by_range(*_joined(own), filter_bits)
    return run


def _bit_maps(buckets: DataFrame, filter_bits: int) -> list[np.ndarray]:
    """The bit maps of all ranges of places, put together: buckets that documents share, and those with differing contents.

    A map with few buckets is folded, half onto half, so that tasks receive no more than they need.
    """
    parts = buckets.repartition("part").sortWithinPartitions("part").mapInArrow(_counted, "part int, shared binary, mixed binary")
    maps = [np.zeros(max(filter_bits, RANGE) // 8, np.uint8) for _ in range(2)]
    for part, *values in parts.collect():  # as large as the maps
        for bits, value in zip(maps, values, strict=True):
            bits[part * RANGE // 8 : (part + 1) * RANGE // 8] = np.frombuffer(value, np.uint8)
    for i, bits in enumerate(maps):
        bits = bits[: filter_bits // 8]
        while len(bits) > 4096 and int(np.bitwise_count(bits).sum()) * SPARSE < len(bits) * 8:
            half = len(bits) // 2
            bits = bits[:half] | bits[half:]
        maps[i] = bits
    return maps


def _shared_stretches(length: int, grams_: np.ndarray, shared: np.ndarray, mixed: np.ndarray):
    """What is left to settle: stretches with content to compare, stretches to settle by digest, and runs that are gone already."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                ids, row, gram, first, last, content, compare = part.column(0).to_pylist(), [], [], [], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    g, a, b, own, stretch, bucket = _open_stretches(text, length, grams_)
                    keep = np.unique(stretch[_open(shared, bucket)])
                    row.append(np.full(len(keep), i)), gram.append(g[keep]), first.append(a[keep]), last.append(b[keep])
                    content += [own[k] for k in keep.tolist()]
                    compare.append(np.isin(keep, stretch[_open(mixed, bucket)]))
                if not content:
                    continue
                row, gram, first, last, compare = map(np.concatenate, (row, gram, first, last, compare))
                earliest = {}
                for i, c in zip(row.tolist(), content, strict=True):
                    if c not in earliest or ids[i] < earliest[c]:
                        earliest[c] = ids[i]
                sent = np.array([ids[i] == earliest[c] for i, c in zip(row.tolist(), content, strict=True)])
                # The others are gone as a whole; those that touch in a document become one run, dealt to any task.
                r, a, b = row[~sent], first[~sent], last[~sent]
                new = np.flatnonzero((np.diff(r, prepend=-1) != 0) | (a > np.concatenate((a[:1], b[:-1]))))
                end = np.append(new[1:], len(r))[: len(new)] - 1
                text, whole = np.flatnonzero(sent & compare), np.flatnonzero(sent & ~compare)
                key = np.concatenate((gram[text], _digests([content[k] for k in whole.tolist()]), mix(gram[~sent][new] + r[new].astype(np.uint64))))
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(np.concatenate((row[text], row[whole], r[new])))),
                    pa.array(np.repeat(np.array([COMPARE, SETTLE, GONE], np.int8), [len(text), len(whole), len(new)])), pa.array(key.view(np.int64)),
                    pa.array(np.concatenate((first[text], first[whole], a[new]))), pa.array(np.concatenate((last[text], last[whole], b[end]))),
                    pa.array([content[k] for k in text.tolist()] + [None] * (len(whole) + len(new)), pa.binary()),
                ], ["id", "kind", "gram", "first", "last", "content"])
    return run


def _later_copies(part: pa.RecordBatch, last: tuple | None) -> tuple[pa.Array, tuple | None]:
    """Which of the rows, in the order of digest and id, have an earlier document before them; ``last`` is the digest before them and its owner."""
    later = []
    for digest, own in zip(part.column(2).to_pylist(), part.column(0).to_pylist(), strict=True):
        if last is None or last[0] != digest:
            last = (digest, own)
        later.append(last[1] != own)
    return pa.array(later, pa.bool_()), last


def _strings_of(content: pa.BinaryArray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, row, offset): the identity of every string in ``content``, its row and its place there."""
    ends = np.frombuffer(content.buffers()[1], np.int32)[content.offset : content.offset + len(content) + 1].astype(np.int64)
    data = np.frombuffer(content.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    n = np.diff(ends) - length + 1
    row = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    return strings(data, length)[offset + (ends[:-1] - ends[0])[row]], row, offset


def _seen_before(length: int):
    """Runs of bytes whose strings an earlier document has; rows come ordered by kind, gram (or digest) and id.

    Between blocks only the strings of the last gram are remembered.
    """
    size = STRETCHES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, owner, digest = None, 0, None
        known, owners = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, size):
                part = batch.slice(begin, size)
                settled = part.filter(pc.equal(part.column(1), SETTLE))
                later, digest = _later_copies(settled, digest)
                for gone in (settled.filter(later), part.filter(pc.equal(part.column(1), GONE))):
                    yield gone.select(["id", "first", "last"]).rename_columns(["id", "a", "b"])
                part = part.filter(pc.equal(part.column(1), COMPARE))
                if not part.num_rows:
                    continue
                ids, gram = part.column(0).to_pylist(), part.column(2).to_numpy()
                # Number the (gram, id) pairs in their order; the first owner of a string has the smallest id.
                pairs = list(zip(gram.tolist(), ids, strict=True))
                new = np.array([x != y for x, y in zip(pairs, [last, *pairs[:-1]], strict=True)])
                own = owner + np.cumsum(new)
                string, row, offset = _strings_of(part.column(5), length)
                if last is None or last[0] != pairs[0][0]:
                    known, owners = known[:0], owners[:0]
                every = np.concatenate((known, string))
                value, first, which = np.unique(every, return_index=True, return_inverse=True)
                had = np.concatenate((owners, own[row]))[first]
                gone = np.flatnonzero(had[which[len(known):]] != own[row])
                starts = np.flatnonzero(np.diff(gone, prepend=-2) + (np.diff(row[gone], prepend=-1) != 0) != 1)
                stops = np.append(starts[1:], len(gone))[: len(starts)] - 1
                a, b, at = offset[gone[starts]], offset[gone[stops]] + length, row[gone[starts]]
                base = part.column(3).to_numpy()[at]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at)), pa.array(base + a), pa.array(base + b)], ["id", "a", "b"])
                of_last = np.concatenate((np.full(len(known), gram[0]), gram[row]))[first] == gram[-1]
                known, owners, last, owner = value[of_last], had[of_last], pairs[-1], int(own[-1])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, digests, texts = [], [], [], [], []
        for text, starts, ends in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
            raw = text.encode("utf-8")
            kept, at, gone, n = [], 0, 0, 0
            end = -1
            for a, b in sorted(zip(starts or (), ends or (), strict=True)):
                if a > end:
                    kept.append(raw[at:a])
                    n += 1
                    gone += b - a
                elif b > end:
                    gone += b - end
                end = max(end, b)
                at = end
            kept.append(raw[at:])
            rest = b"".join(kept)
            sizes.append(len(raw)), removed.append(gone), spans.append(n)
            digests.append(hashlib.sha256(rest).hexdigest()), texts.append(rest)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), *[pa.array(x, pa.int64()) for x in (sizes, removed, spans)], pa.array(digests, pa.string()), pa.array(texts, pa.binary()),
        ], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, filter_bits: int = 1 << 28, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(``doc_id``, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row of ``docs``.

    ``kept`` holds the remaining bytes, which may end inside a character.
    ``n_spans`` counts maximal removed runs.  Texts are judged as they came in,
    not by what is left of earlier ones.  NULL text counts as empty; rows
    without an id keep their text and take nothing from others; rows that share
    an id do not take from each other.  ``length`` may be 32 to 64 bytes,
    ``filter_bits`` is a power of two from 2**15.
    """
    content = text_of(text)
    rows = docs.select(F.col(doc_id).alias("id"), content.alias("text"))
    known = rows.where(F.col("id").isNotNull() & (F.octet_length("text") >= length))
    id_type = rows.schema["id"].dataType.simpleString()

    texts = known.select("text")
    ranges = "part int, width tinyint, steps binary, contents binary"
    grams_, _ = _bit_maps(texts.mapInArrow(_grams_by_document(length, filter_bits), ranges), filter_bits)
    shared, mixed = _bit_maps(texts.mapInArrow(_contents_by_document(length, grams_, filter_bits), ranges), filter_bits)

    left = known.mapInArrow(_shared_stretches(length, grams_, shared, mixed), f"id {id_type}, kind tinyint, gram bigint, first bigint, last bigint, content binary")
    repeated = left.repartition("gram").sortWithinPartitions("kind", "gram", "id").mapInArrow(_seen_before(length), f"id {id_type}, a bigint, b bigint")
    spans = repeated.groupBy("id").agg(F.collect_list(F.struct("a", "b")).alias("spans"))
    joined = rows.join(spans.select(F.col("id").alias("own"), "spans"), same(F.col("id"), F.col("own")), "left").select(
        "id", "text", F.col("spans.a").alias("a"), F.col("spans.b").alias("b"))
    return joined.mapInArrow(
        _cut, f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    ).withColumnRenamed("id", doc_id)
