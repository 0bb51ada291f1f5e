"""Near duplicates by the Jaccard similarity of word shingles, found through SetSketch registers.

A register of a set keeps the smallest of its elements' random values, rounded down to a
power of a base close to 1.  Registers of a union are the larger ones of both sets, and
similar sets agree in most of them.  Sets that agree in all registers of a band are
candidates.  The registers of both together give the most likely similarity, and pairs
for which that is near the threshold or above are compared shingle by shingle.

Only the groups matter, not all pairs in them.  So the sets of a band's bucket are first
compared with one of them alone, drawn anew for each bucket; after that, only pairs that
lie in different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.llm.components import connected_components
from tickfold.llm.texts import map_texts, sent_if_small
from tickfold.session import require_checkpoint_dir

SHINGLE_WORDS = 3
LEAST_PERCENT = 85
#: A pair at the threshold misses all bands less than once in ten million times.
BANDS, BAND_REGISTERS = 28, 5
REGISTERS = BANDS * BAND_REGISTERS
BASE = 1.001
RATE = 20.0
MOST = (1 << 16) - 1
#: Estimates may fall short of the threshold by so many standard deviations.
DEVIATIONS = 5
#: Candidates of each set that are compared before groups are formed.
FIRST_PARTNERS = 3
#: Up to so many doc_ids (8 MB) are sent to all executors to pick out texts; more are joined.
BROADCAST_IDS = 1_000_000
#: Buckets with more pairs between groups than this are compared block by block, of so many sets each.
BUCKET_PAIRS = 2_000
BLOCK_SETS = 1024
_FACTORS = np.random.default_rng(1).integers(0, 1 << 64, REGISTERS, np.uint64) | np.uint64(1)
_ELEMENTS = 256


def shingle_set(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a UTF-8 text's distinct shingles, A-Z lower-cased.

    A text of fewer words has one shingle of them all, a text without words none.
    """
    words = text.lower().split()  # of bytes: A-Z only, and the six ASCII spaces
    if not words:
        return np.zeros(0, np.uint64)
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(0)), np.uint64))


def registers(elements: np.ndarray) -> np.ndarray:
    """The set's registers; ``elements`` are random 64-bit numbers, one at least."""
    least = np.full(REGISTERS, MOST, np.uint64) << np.uint64(48)
    for at in range(0, len(elements), _ELEMENTS):
        np.minimum(least, (elements[at : at + _ELEMENTS, None] * _FACTORS).min(0), out=least)
    times = -np.log1p(-(least.astype(float) + 1) / 2.0**64) / RATE  # exponentially distributed
    return np.clip(np.floor(1 - np.log(times) / np.log(BASE)), 0, MOST).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of sets, from rows of registers and the sets' sizes."""
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - more - less
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    step = (BASE - 1) / BASE
    chance = lambda x: -np.log1p(-x * step) / np.log(BASE)  # that one register is larger, x being the share of such elements
    slope = lambda x: step / (np.log(BASE) * (1 - x * step))
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(20):  # the likelihood has one peak
        middle = (low + high) / 2
        x, y = np.maximum(u - v * middle, 1e-12), np.maximum(v - u * middle, 1e-12)
        p, q = chance(x), chance(y)
        rises = same * (v * slope(x) + u * slope(y)) / np.maximum(1 - p - q, 1e-12) > more * v * slope(x) / p + less * u * slope(y) / q
        low, high = np.where(rises, middle, low), np.where(rises, high, middle)
    return (low + high) / 2


def sketches(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, node, registers) of every whole text; ``node`` is a hash of the set, equal for equal sets."""

    def rows(ids: list, texts: list[bytes]) -> dict[str, list]:
        sets = [shingle_set(text, shingle_words) for text in texts]
        return {
            "doc_id": ids, "n_shingles": [len(s) for s in sets], "node": [_node(s) for s in sets],
            "registers": [registers(s).tobytes() if len(s) else None for s in sets],
        }

    return map_texts(docs, rows, "doc_id bigint, n_shingles bigint, node bigint, registers binary")


def _node(elements: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes())).view(np.int64))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _banded(sets: DataFrame) -> DataFrame:
    """(key, node, n) for each band of each set."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = _matrix(part.column("registers")).reshape(-1, BANDS, BAND_REGISTERS).astype(np.uint64)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(values), 1))
            for i in range(BAND_REGISTERS):
                keys = (keys ^ values[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(29)
            columns = [keys.ravel().view(np.int64), *(np.repeat(part.column(c).to_numpy(), BANDS) for c in ("node", "n"))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "node", "n"])

    return sets.select("node", "n", "registers").mapInArrow(batches, "key bigint, node bigint, n bigint")


def _likely(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """(a, b, similarity) of those ``pairs`` whose registers do not speak against the threshold."""
    share = least_percent / 100
    enough = share - DEVIATIONS * (share * (1 - share) / REGISTERS) ** 0.5
    side = lambda name: sets.select(F.col("node").alias(name), F.struct("n", "registers").alias(f"of_{name}"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            (size_a, a), (size_b, b) = ((part.column(c).field("n").to_numpy(), _matrix(part.column(c).field("registers"))) for c in ("of_a", "of_b"))
            found = likely_similarity(a, b, size_a, size_b)
            columns = [part.column("a"), part.column("b"), pa.array(found)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "similarity"]).filter(pa.array(found >= enough))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(batches, "a bigint, b bigint, similarity double")


def _whole_sets(nodes: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) of the given sets, made anew from their texts."""
    firsts = sent_if_small(nodes.join(sets, "node").select(F.col("first_id").alias("doc_id")).distinct(), BROADCAST_IDS)
    texts = docs.select("doc_id", "text").join(firsts, "doc_id", "left_semi")

    def rows(ids: list, texts: list[bytes]) -> dict[str, list]:
        found = [shingle_set(text, shingle_words) for text in texts]
        return {"node": [_node(s) for s in found], "shingles": [s.view(np.int64) for s in found]}

    return map_texts(texts, rows, "node bigint, shingles array<bigint>").checkpoint()


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """(a, b) of those ``pairs`` whose whole shingle sets are similar enough."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    full = _whole_sets(ends, sets, docs, shingle_words)
    side = lambda name: full.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    similar = 100 * common >= least_percent * (F.size("of_a") + F.size("of_b") - common)
    return pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a").filter(similar).select("a", "b").distinct().checkpoint()


def _block_links(few: pa.Table, members: pa.Table, least_percent: int) -> pa.Table:
    """Links of one block of sets with another one; every pair's common shingles are counted, none becomes a row."""
    full = members.column("shingles").combine_chunks()
    values, codes = np.unique(full.flatten().to_numpy(), return_inverse=True)
    sizes = full.value_lengths().to_numpy().astype(np.int64)
    starts, marked = sizes.cumsum() - sizes, np.zeros(len(values), np.int64)
    nodes, groups = (members.column(c).to_numpy() for c in ("node", "component"))
    found: list[tuple[int, int]] = []
    for node, group, shingles in zip(few.column("node").to_pylist(), few.column("component").to_pylist(), few.column("shingles"), strict=True):
        own = shingles.values.to_numpy()
        place = np.minimum(np.searchsorted(values, own), len(values) - 1)
        known = place[values[place] == own]
        marked[known] = 1
        common = np.add.reduceat(marked[codes], starts)
        marked[known] = 0
        linked = (100 * common >= least_percent * (len(own) + sizes - common)) & (groups != group)
        found += [(node, other) for other in nodes[linked].tolist()]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _links_in_blocks(split: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """Links between the groups of large buckets."""
    full = _whole_sets(split.select("node").distinct(), sets, docs, shingle_words)
    rows = split.join(full, "node").withColumns({
        "few_blocks": F.ceil(F.col("few") / BLOCK_SETS).cast("int"), "blocks": F.ceil(F.col("members") / BLOCK_SETS).cast("int"),
    })
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["key", "few_block", "block", "node", "component", "shingles"]
    left = rows.filter("component != largest").withColumn("few_block", own("few_blocks")).withColumn("block", every("blocks")).select(columns)
    right = rows.withColumn("block", own("blocks")).withColumn("few_block", every("few_blocks")).select(columns).toDF(*columns)

    def compare(few: pa.Table, members: pa.Table) -> pa.Table:
        if not few.num_rows or not members.num_rows:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        return _block_links(few, members, least_percent)

    keys = columns[:3]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "a bigint, b bigint").distinct().checkpoint()


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked if the shingles that both have are at least ``least_percent``
    hundredths of those that either has.  component_id is the smallest doc_id that links
    lead to; that document is kept.  Null texts and texts without words are linked with
    nothing.  Rows without a doc_id take no part: they have no component and are kept.
    Repeated rows share their component.
    """
    require_checkpoint_dir(docs.sparkSession)
    sketched = sketches(docs, shingle_words).checkpoint()
    # One row per distinct set: copies, however many, meet only in this sum.
    sets = sketched.filter("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")
    ).checkpoint()
    groups = _groups(sets, docs, shingle_words, least_percent)
    labelled = sets.select("node", "first_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = labelled.join(least, "component").select("node", "component_id").checkpoint()
    return sketched.join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _groups(sets: DataFrame, docs: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """(node, component) of all sets that are linked with another one."""
    banded = _banded(sets)
    repeated = banded.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    shared = banded.join(repeated, "key").checkpoint()
    close = lambda m, n: F.least(m, n) * 100 >= least_percent * F.greatest(m, n)
    centres = shared.groupBy("key").agg(F.min(F.struct(F.xxhash64("key", "node"), F.col("node").alias("a"), F.col("n").alias("m"))).alias("centre"))
    spokes = shared.join(centres.select("key", "centre.a", "centre.m"), "key").filter((F.col("a") != F.col("node")) & close(F.col("n"), F.col("m")))
    met = sets.join(shared.select("node").distinct(), "node", "left_semi").checkpoint()
    likely = _likely(spokes.select("a", F.col("node").alias("b")).distinct(), met, least_percent).checkpoint()
    best = Window.partitionBy("b").orderBy(F.desc("similarity"), "a")
    ranked = likely.withColumn("rank", F.row_number().over(best)).checkpoint()
    found = _verified(ranked.filter(F.col("rank") <= FIRST_PARTNERS), met, docs, shingle_words, least_percent)
    groups = connected_components(found).checkpoint()
    label = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
    later = ranked.filter(F.col("rank") > FIRST_PARTNERS).join(label("a"), "a", "left").join(label("b"), "b", "left")
    later = later.filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
    split = _split_buckets(shared.filter("size > 2"), groups)
    large = F.col("few") * F.col("members") > BUCKET_PAIRS
    rest = later.unionByName(_likely(_between_groups(split.filter(~large), close), met, least_percent).select("a", "b"))
    more = _verified(rest.distinct().checkpoint(), met, docs, shingle_words, least_percent)
    links = found.unionByName(more)
    if not (hot := split.filter(large)).isEmpty():
        links = links.unionByName(_links_in_blocks(hot, met, docs, shingle_words, least_percent))
    return connected_components(links)


def _split_buckets(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, node, n, component, largest, few, members) of buckets whose sets lie in several groups.

    ``few`` counts the sets outside the bucket's largest group.  Pairs between groups have
    one end there at least, so a bucket full of linked near copies takes no further work.
    """
    labelled = shared.join(groups, "node", "left").select("key", "node", "n", F.coalesce("component", "node").alias("component")).checkpoint()
    counts = labelled.groupBy("key", "component").agg(F.count("*").alias("own"))
    buckets = counts.groupBy("key").agg(F.max(F.struct("own", "component")).alias("largest"), F.sum("own").alias("members"))
    buckets = buckets.withColumn("few", F.col("members") - F.col("largest.own")).filter("few > 0")
    return labelled.join(buckets.select("key", F.col("largest.component").alias("largest"), "few", "members"), "key").checkpoint()


def _between_groups(split: DataFrame, close) -> DataFrame:
    """Pairs (a, b) of one bucket that lie in different groups."""
    few = split.filter("component != largest").select("key", F.col("node").alias("a"), F.col("n").alias("m"), F.col("component").alias("own"))
    apart = (F.col("own") != F.col("component")) & ((F.col("component") == F.col("largest")) | (F.col("a") < F.col("node")))
    return few.join(split, "key").filter(apart & close(F.col("m"), F.col("n"))).select("a", F.col("node").alias("b")).distinct()
