"""Fuzzy line de-duplication: MinHash buckets, SimHash, edit similarity, one occurrence per group.

Lines that share a template meet in the same buckets without being copies. A crowded bucket is
therefore first split by further hashes until few lines are left in each part. That finds most of
its near copies with few comparisons. Lines of the bucket that are in different groups after that
are then compared with each other, so that no pair that shares a bucket is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from ledgerfold.operators.tables import broadcast_if_small

from .bits import majority_bits
from .graph import connected_groups
from .storage import stored

# Lines with fewer words and fewer bytes of UTF-8 than these always stay.
MIN_WORDS = 5
MIN_BYTES = 24
LONG_WORD = 24  # bytes; as in scripts without spaces between words
MAX_BITS = 25  # unrelated lines differ in about 32
SIMILARITY = 0.8
BROADCAST_ROWS = 500_000
BUCKETS = 12  # of each line
SMALLEST = 3  # least hashes that two lines share in a bucket
CROWD = 8  # a bucket with more lines is split
_SLICE = 1000  # lines of a crowd that one group of a join compares with the others
_PART = 5  # bits of a further hash that splits a bucket
LONG_LINE = 4000  # characters; longer lines are compared pair by pair, which takes less memory
_TOGETHER = 1 << 18  # characters of lines that are compared at once
_AHEAD = 8  # words passed over to find where two texts go on alike
_HELD = 1 << 20  # bytes of lines gathered before they are hashed
_GAP = b" " * 8
_MIX = np.uint64(0xD6E8FEB86659FD93)
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, (BUCKETS, SMALLEST), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SPACES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def normalised(line: str) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return line.lower().encode("utf-8", "surrogatepass").translate(_SPACES).split()


def without(text: str | None, removed) -> str | None:
    """The text without the lines of these numbers."""
    if text is None or removed is None or not len(removed):
        return text
    gone = set(removed)
    return "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone)


def _mixed(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def _windows(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the eight bytes from the start of each word, and where each line's begin.

    Short words, which are often common ones, are thus seen with what follows them.
    In words of ``LONG_WORD`` bytes or more, every character counts as a start.
    """
    data = b" " + _GAP.join(lines) + _GAP
    codes = np.frombuffer(data, dtype=np.uint8)
    space = codes == 32
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
    long = ends - starts >= LONG_WORD
    if long.any():
        edges = np.zeros(len(codes), dtype=np.int8)
        edges[starts[long]], edges[ends[long]] = 1, -1
        begins = (np.cumsum(edges, dtype=np.int8) & ((codes & 0xC0) != 0x80)).astype(bool)
        begins[starts] = True
        starts = np.flatnonzero(begins)
    eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    sizes = np.array([len(line) + len(_GAP) for line in lines])
    return _mixed(eights[starts]), np.searchsorted(starts, 1 + np.cumsum(sizes) - sizes)


def sketches(lines: list[bytes]) -> dict[str, np.ndarray]:
    """SimHash, length, bucket numbers and splitting hashes of normalised lines, none of them empty.

    Two lines share a bucket if ``SMALLEST`` hash functions each have their least value
    at the same window in both, which is likely if most of their windows are the same.
    ``parts`` holds some bits of one such value of every bucket.
    """
    hashes, begins = _windows(lines)
    columns, parts = {}, np.zeros(len(lines), dtype=np.uint64)
    for i, factors in enumerate(_FACTORS):
        bucket = np.zeros(len(lines), dtype=np.uint64)
        for factor in factors:
            bucket = _mixed(bucket ^ np.minimum.reduceat(hashes * factor, begins))
            if factor == factors[0]:
                parts |= (bucket >> np.uint64(64 - _PART)) << np.uint64(_PART * i)
        columns[f"b{i}"] = (bucket >> np.uint64(32)).astype(np.uint32).view(np.int32)
    sims = majority_bits(hashes, np.diff(begins, append=len(hashes)))
    size = np.array([len(line.decode("utf-8", "replace")) for line in lines], dtype=np.int32)
    return {"sim": sims.view(np.int64), "parts": parts.view(np.int64), "size": size, **columns}


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, hash and sketches of each line that is not too short to be removed, from ``(id, text_hash, text)``."""
    for batch in batches:
        owners, numbers, exact, held, size = [], [], [], [], 0

        def rows() -> pa.RecordBatch:
            owner = pa.array(owners, pa.int64())
            columns = {"id": batch.column(0).take(owner), "text_hash": batch.column(1).take(owner), "line": np.array(numbers, dtype=np.int32),
                       "exact": np.array(exact, dtype=np.uint64).view(np.int64), **sketches(held)}
            return pa.RecordBatch.from_pydict(columns)

        for owner, text in enumerate(batch.column(2)):
            for number, line in enumerate((text.as_py() or "").split("\n")):
                words = normalised(line)
                plain = b" ".join(words)
                if len(words) >= MIN_WORDS or len(plain) >= MIN_BYTES:
                    owners.append(owner)
                    numbers.append(number)
                    exact.append(xxhash.xxh64_intdigest(plain))
                    held.append(plain)
                    size += len(plain)
                    if size > _HELD:
                        yield rows()
                        owners, numbers, exact, held, size = [], [], [], [], 0
        if held:
            yield rows()


def _places(text: str) -> dict[str, int]:
    """For each character, an integer with the bits of its places set."""
    size, marks = len(text) // 8 + 1, {}
    for i, character in enumerate(text):
        if character not in marks:
            marks[character] = bytearray(size)
        marks[character][i >> 3] |= 1 << (i & 7)
    return {character: int.from_bytes(bits, "little") for character, bits in marks.items()}


def _differing(a: str, b: str) -> tuple[str, str]:
    """Both texts without their equal beginnings and ends."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    a, b = a[low:], b[low:]
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        same = a[len(a) - middle:len(a) - low] == b[len(b) - middle:len(b) - low]
        low, high = (middle, high) if same else (low, middle - 1)
    return a[:len(a) - low], b[:len(b) - low]


def edits(a: str, b: str, most: float = float("inf")) -> int:
    """The least number of inserted, deleted and replaced characters between two texts.

    Once it is certain to exceed ``most``, some number above ``most`` is returned.

    Equal beginnings and ends are cut off first. A column of the distance table
    is then held as the bits of two integers, its steps up and its steps down,
    so that one character of the other text costs a few operations.
    """
    a, b = _differing(a, b)
    if not a or not b:
        return len(a) + len(b)
    places = _places(a)
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = every, 0, len(a)
    for left, character in zip(range(len(b) - 1, -1, -1), b):
        match = places.get(character, 0)
        level = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | (every & ~(level | up)), up & level
        distance += bool(right_up & last) - bool(right_down & last)
        if distance - left > most:
            return distance - left
        right_up, right_down = right_up << 1 | 1, right_down << 1
        match |= down
        up, down = (right_down | ~(match | right_up)) & every, right_up & match & every
    return distance


def _aligned(a: str, b: str, most: float) -> int:
    """The cost of one way to turn ``a`` into ``b`` word by word, so never less than ``edits``.

    Where words differ, up to ``_AHEAD`` words are passed over until both texts go on alike.
    This accepts most near copies quickly; it can't reject any. Costs above ``most`` may be incomplete.
    """
    left, right = a.split(" "), b.split(" ")
    i, j, cost, m, n = 0, 0, 0, len(left), len(right)
    while i < m and j < n and cost <= most:
        if left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        skip = (1, 1)
        for k in range(1, _AHEAD + 1):
            if i + k < m and j + k < n and left[i + k] == right[j + k]:
                skip = (k, k)
            elif i + k < m and left[i + k] == right[j]:
                skip = (k, 0)
            elif j + k < n and left[i] == right[j + k]:
                skip = (0, k)
            else:
                continue
            break
        gone, new = left[i:i + skip[0]], right[j:j + skip[1]]
        cost += max(sum(map(len, gone)) + len(gone), sum(map(len, new)) + len(new))
        i, j = i + skip[0], j + skip[1]
    return cost + sum(map(len, left[i:])) + m - i + sum(map(len, right[j:])) + n - j


def near_equal(a: str, b: str) -> bool:
    """Whether the edit similarity of two texts is ``SIMILARITY`` or more."""
    if len(a) < len(b):
        a, b = b, a
    most = (1 - SIMILARITY) * len(a) + 1e-9
    if len(a) - len(b) > most:
        return False
    a, b = _differing(a, b)
    return len(a) <= most or _aligned(a, b, most) <= most or edits(a, b, most) <= most


def _codes(texts: list[str], size: int) -> np.ndarray:
    """The characters of texts of ``size`` characters, one column for each text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(texts), size)
    return codes.T


def _within(pairs: list[tuple[str, str, int]]) -> np.ndarray:
    """Whether each pair ``(a, b, most)`` differs by up to ``most`` edits; no ``b`` is longer than its ``a``.

    The distance tables of all pairs are filled together, one line across the table
    (equal sums of both places) after the other. Only places near the diagonal can lie on a way of up to
    ``most`` edits. Pairs that have exceeded their limit everywhere are left out of the next lines.
    Equal characters put in front bring the shorter texts to one length.
    """
    most, longer = np.array([m for _, _, m in pairs]), np.array([len(a) - len(b) for a, b, _ in pairs])
    size, more = max(len(b) for _, b, _ in pairs), int(longer.max())
    aside = (most - longer) // 2
    low = int(aside.max()) // 2 * 2 + 2  # even, so that lines of even number hold places of even distance from the diagonal
    half = (low + int((longer + aside).max())) // 2 + 1
    edge, whole = low + half + 1, size + more
    a = _codes([("\0" * (edge + size - len(b)) + a).ljust(whole + 2 * edge, "\0") for a, b, _ in pairs], whole + 2 * edge)
    b = _codes([("\0" * (edge + size - len(b)) + b).ljust(whole + 2 * edge, "\0") for _, b, _ in pairs], whole + 2 * edge)[::-1]
    kind = np.uint16 if max(a.max(), b.max()) < 1 << 16 and whole < 1 << 13 else np.uint32
    a, b = np.ascontiguousarray(a, dtype=kind), np.ascontiguousarray(b, dtype=kind)
    far = np.iinfo(kind).max // 2
    even, odd = np.full((half + 1, len(pairs)), far, dtype=kind), np.full((half + 2, len(pairs)), far, dtype=kind)
    even[low // 2] = 0
    near, left = np.zeros(len(pairs), dtype=bool), np.arange(len(pairs))
    for line in range(1, 2 * size + more + 1):
        shift = line % 2
        own, beside = (odd[1:-1], even) if shift else (even, odd)
        first = (line - low + shift) // 2 - 1 + edge  # place in a of the first entry; its place in b falls as that in a grows
        last = len(b) - 1 - ((line + low - shift) // 2 - 1 + edge)
        cost = a[first:first + len(own)] ^ b[last:last + len(own)]
        np.minimum(cost, 1, out=cost)
        cost += own
        np.minimum(beside[:-1], beside[1:], out=own)
        own += 1
        np.minimum(own, cost, out=own)
        if line >= 2 * size:
            done = np.flatnonzero(longer[left] == line - 2 * size)
            near[left[done]] = own[(line - 2 * size + low - shift) // 2, done] <= most[left[done]]
        elif line % 32 == 0:
            open_ = np.minimum(even.min(axis=0), odd.min(axis=0)) <= most[left]
            if 4 * open_.sum() < 3 * len(left):
                left = left[open_]
                if not len(left):
                    break
                a, b, even, odd = (np.ascontiguousarray(x[:, open_]) for x in (a, b, even, odd))
    return near


def near_equals(left: Iterable[str], right: Iterable[str], align: bool = True) -> np.ndarray:
    """``near_equal`` of many pairs; those of similar length are compared together.

    ``align`` first looks for equal words, which saves time where most pairs are near copies. The result is the same.
    """
    out, rest = [], []
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) < len(b):
            a, b = b, a
        most = int((1 - SIMILARITY) * len(a) + 1e-9)
        if len(a) - len(b) > most:
            out.append(False)
        elif len(a) > LONG_LINE:
            out.append(near_equal(a, b))
        else:
            a, b = _differing(a, b)
            out.append(len(a) <= most or align and _aligned(a, b, most) <= most)
            if not out[-1]:
                # of similar length first, then of similar limit
                rest.append((len(b).bit_length(), len(b) >> max(len(b).bit_length() - 3, 0), most, i, a, b))
    out = np.array(out, dtype=bool)
    rest.sort(key=lambda r: r[:4])
    start, size = 0, 0
    for end, (*length, most, _, a, _) in enumerate(rest):
        if length != [*rest[start][:2]] or most > 1.5 * rest[start][2] + 8 or size > _TOGETHER:
            out[[r[3] for r in rest[start:end]]] = _within([(a, b, most) for _, _, most, _, a, b in rest[start:end]])
            start, size = end, 0
        size += len(a)
    if rest:
        out[[r[3] for r in rest[start:]]] = _within([(a, b, most) for _, _, most, _, a, b in rest[start:]])
    return out


def _close(align: bool) -> Callable:
    def close(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series(near_equals(left, right, align), dtype=bool)
    return close


def _texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """The normalised texts of the lines with the given numbers."""
    for texts, numbers in batches:
        out = []
        for text, wanted in zip(texts, numbers):
            lines = text.split("\n")
            out.append([b" ".join(normalised(lines[i])).decode("utf-8", "replace") for i in wanted])
        yield pd.Series(out)


def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, removed in batches:
        yield pd.Series([without(t, r) for t, r in zip(texts, removed)], dtype=object)


def _bucket_keys() -> Column:
    """The buckets of a line, numbered apart."""
    return F.array(*[F.col(f"b{i}").cast("long") + F.lit(i << 32) for i in range(BUCKETS)])


def _candidates(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(a, b)`` of nodes to compare first, ``a < b``, and the members ``(crowd, node)`` of all buckets with more than ``CROWD`` lines.

    All lines of a bucket with up to ``CROWD`` lines are paired. A larger bucket is split by one more
    hash at a time, and the lines of the first part that is small enough are paired. Besides, each line
    meets the first line of its bucket and of its last crowded part, which joins crowds of real copies.
    """
    own = nodes.select("node", "parts", F.explode(_bucket_keys()).alias("key"))
    buckets = stored(own.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("n")).filter("n > 1"), "buckets")
    members = stored(own.join(buckets.filter("n > 2").select("key", "a", "n").hint("shuffle_hash"), "key"), "members")
    bits, tree = BUCKETS * _PART, F.expr("cast(shiftright(key, 32) as int)")
    turned = members.filter(F.col("n") > CROWD).withColumn("tree", tree).withColumn("parts", F.expr(
        f"(shiftleft(parts, {bits} - {_PART} * tree) | shiftrightunsigned(parts, {_PART} * tree)) & {(1 << bits) - 1}"))
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.xxhash64("key", F.lit(level), F.col("parts").bitwiseAND(
        (1 << _PART * (level + 1)) - (1 << _PART))).alias("part")) for level in range(1, BUCKETS)])
    split = turned.select("node", "key", F.explode(levels).alias("l")).select("node", "key", "l.*")
    sizes = stored(split.groupBy("part").agg(F.min("node").alias("lead"), F.count("*").alias("n")), "parts")
    small = F.col("n") <= CROWD
    placed = stored(split.join(sizes, "part").groupBy("node", "key").agg(
        F.min(F.when(small, F.struct("level", "part", "n"))).alias("small"), F.max(F.when(~small, F.struct("level", "part", "lead"))).alias("crowd")), "placed")
    few = stored(members.filter(small).select(F.col("key").alias("part"), "node").union(
        placed.filter("small.n > 1").select("small.part", "node")), "few")
    others = few.select("part", F.col("node").alias("b"))
    pairs = (buckets.filter("n = 2").select("a", "b")
             .union(few.join(others, "part").filter("node < b").select(F.col("node").alias("a"), "b"))
             .union(members.filter(~small & (F.col("a") != F.col("node"))).select("a", F.col("node").alias("b")))
             .union(placed.filter("crowd.lead < node").select("crowd.lead", "node")))
    return pairs, members.filter(~small).select(F.col("key").alias("crowd"), "node")


def _in_range(a: str, b: str) -> Column:
    """Whether two lines, given by the prefixes of their columns, may be near copies by SimHash and length."""
    shorter, longer = F.least(f"{a}size", f"{b}size"), F.greatest(f"{a}size", f"{b}size")
    return (F.bit_count(F.col(f"{a}sim").bitwiseXOR(F.col(f"{b}sim"))) <= MAX_BITS) & (shorter >= SIMILARITY * longer - 1e-9)


def _apart(crowds: DataFrame, groups: DataFrame, lines: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` of a crowd's nodes, ``a < b``, that are in range and not in one group yet.

    ``lines`` has ``node``, ``sim`` and ``size``. The lines of a large crowd are dealt to slices, each of
    which meets the whole crowd, so that no task has to compare all pairs of a crowd.
    """
    members = stored(crowds.join(lines, "node").join(groups, "node", "left").select("crowd", "node", "sim", "size", F.coalesce("root", "node").alias("group")), "crowds")
    mixed = members.groupBy("crowd").agg(F.ceil(F.count("*") / _SLICE).cast("int").alias("slices"), F.min("group").alias("low"), F.max("group").alias("high"))
    members = members.join(mixed.filter("low < high").select("crowd", "slices"), "crowd")
    own = members.withColumn("slice", F.expr("cast(pmod(xxhash64(node), slices) as int)"))
    other = members.select("crowd", F.explode(F.expr("sequence(0, slices - 1)")).alias("slice"), *[F.col(c).alias(f"other_{c}") for c in ("node", "sim", "size", "group")])
    pairs = own.join(other, ["crowd", "slice"]).filter((F.col("group") < F.col("other_group")) & _in_range("", "other_"))
    return pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` as ``row`` with ``clean_text``, ``n_lines`` and ``n_removed``.

    Lines of at least ``MIN_WORDS`` words or ``MIN_BYTES`` bytes are near copies if their
    normalised texts have an edit similarity of ``SIMILARITY`` or more. That is checked for
    lines that share a MinHash bucket and whose SimHashes differ in up to ``MAX_BITS`` bits,
    as nearly all such lines do. Of each connected group only the first occurrence stays, by
    document id (null first), then by place. Shorter lines always stay.
    Only hashes are shuffled; texts are read again for lines in candidate pairs.
    Rows with equal id and text count as one document and are treated alike.
    Null texts stay null; an empty table gives no rows.
    """
    sketch = ["sim", "parts", "size", *[f"b{i}" for i in range(BUCKETS)]]
    texts_of = F.pandas_udf(_texts, "array<string>")
    left_of = F.pandas_udf(_without, "string").asNondeterministic()  # so that a filter on its result doesn't run it again
    keyed = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    schema = StructType([*keyed.select("id", "text_hash").schema]).add("line", IntegerType()).add("exact", LongType())
    for name in sketch:
        schema = schema.add(name, LongType() if name in ("sim", "parts") else IntegerType())
    lines = stored(keyed.select("id", "text_hash", "text").mapInArrow(_fingerprints, schema), "lines")
    place = F.struct("id", "text_hash", "line")
    first = lines.groupBy("exact").agg(F.min(F.struct(place.alias("place"), *sketch)).alias("first"), F.count("*").alias("n"))
    distinct = stored(first.select("exact", F.col("first.place").alias("first"), "n", *[f"first.{c}" for c in sketch]), "distinct")

    def in_documents(rows: DataFrame):
        return keyed.id.eqNullSafe(rows.d) & (keyed.text_hash == rows.h)

    pairs, crowds = _candidates(distinct.withColumnRenamed("exact", "node"))
    a, b = (distinct.select(F.col("exact").alias(x), F.struct("sim", "size").alias(f"of_{x}")) for x in "ab")
    pairs = stored(pairs.distinct().join(a, "a").join(b, "b").filter(_in_range("of_a.", "of_b.")).select("a", "b"), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("exact")).union(crowds.select("node")).distinct()
    wanted = ends.join(distinct, "exact").groupBy(F.col("first.id").alias("d"), F.col("first.text_hash").alias("h")).agg(
        F.collect_list(F.struct("exact", "first.line")).alias("p"))
    wanted = broadcast_if_small(stored(wanted, "wanted"), BROADCAST_ROWS)
    read = keyed.join(wanted, in_documents(wanted)).select("p.exact", texts_of("text", "p.line").alias("norm"))
    norms = stored(read.select(F.explode(F.arrays_zip("exact", "norm")).alias("t")).select("t.exact", "t.norm").dropDuplicates(["exact"]), "texts")

    def similar(pairs: DataFrame, align: bool, tasks: int = 0) -> DataFrame:
        """The pairs whose lines are near copies; ``tasks`` spreads pairs that take long for their size."""
        close = F.pandas_udf(_close(align), "boolean")
        both = (pairs.join(norms.select(F.col("exact").alias("a"), F.col("norm").alias("x")), "a")
                .join(norms.select(F.col("exact").alias("b"), F.col("norm").alias("y")), "b"))
        both = both.repartition(tasks, "a", "b") if tasks else both
        return stored(both.filter(close("x", "y")).select("a", "b"), "links")

    groups = connected_groups(similar(pairs, align=True))
    rest = _apart(crowds, groups, distinct.select(F.col("exact").alias("node"), "sim", "size"))
    rest = stored(rest.join(pairs, ["a", "b"], "left_anti"), "rest")
    if not rest.isEmpty():
        more = similar(rest, align=False, tasks=int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        groups = connected_groups(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    named = stored(distinct.join(groups, F.col("exact") == F.col("node"), "left")
                   .filter("root is not null or n > 1").select("exact", "first", "n", F.coalesce("root", "exact").alias("group")), "named")
    keep = named.groupBy("group").agg(F.min("first").alias("keep"), F.sum("n").alias("total")).filter("total > 1")
    keep = broadcast_if_small(stored(named.join(keep, "group").select("exact", "keep"), "keep"), BROADCAST_ROWS)
    removed = (lines.join(keep, "exact").filter(place != F.col("keep")).groupBy(F.col("id").alias("d"), F.col("text_hash").alias("h"))
               .agg(F.collect_set("line").alias("removed")))
    removed = broadcast_if_small(stored(removed, "removed"), BROADCAST_ROWS)
    return keyed.join(removed, in_documents(removed), "left").select(
        "row", left_of("text", "removed").alias("clean_text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
