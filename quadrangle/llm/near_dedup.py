"""Near-duplicate documents by MinHash signatures and an inverted join of their coordinates.

Documents with equal shingle sets are one class, so copies cost one row each.
Every class posts itself under its (coordinate, value) pairs.  Pairs that no
other class has are skipped; of the others only the rarest are merged, so many
that two classes with enough collisions must meet under one of them.  Pairs of
classes with enough colliding coordinates are confirmed on their full shingle
sets.

Pages of one template share many values without being copies.  They are told
apart by sketches, one byte for each of many more coordinates, before any
shingle set is fetched for them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.components import components
from quadrangle.llm.text import map_rows, utf8, word_hashes

SHINGLE_WORDS = 5

#: Two sets are linked if their intersection is at least this percentage of their union.
LINK_PERCENT = 75

#: Coordinates that are posted, and how many of them must collide.  Of 64 coordinates, 48 collide
#: on average at a similarity of 0.75, and fewer than 34 in one of over 10,000 such pairs.
COORDINATES = 64
MATCHES = 34

#: Coordinates of a sketch, posted ones included, and how many of its bytes must collide: 144 do on
#: average at a similarity of 0.75, and fewer than 121 in one of over 10,000 such pairs.  At a
#: similarity of 0.5, fewer than one pair in 1,000 has as many.  At most 255, as counts are bytes.
SKETCH_BYTES = 192
SKETCH_MATCHES = 121

#: Classes compared together, about: by their sketches, and by their shingle sets.
SKETCH_BLOCK = 4000
BLOCK_MEMBERS = 1000

_draw = np.random.default_rng(20_240_601)
FACTORS = _draw.integers(0, 2**31, SKETCH_BYTES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
MASKS = _draw.integers(0, 2**32, SKETCH_BYTES, dtype=np.uint32)
PLACES = _draw.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; words compare without case in A-Z."""
    words = word_hashes((text or b"").lower().split())
    length = min(SHINGLE_WORDS, len(words))
    if not length:
        return words
    found = np.full(len(words) - length + 1, length, np.uint64)
    for place in range(length):
        found += words[place:len(words) - length + 1 + place] * PLACES[place]
    found ^= found >> np.uint64(32)
    found *= PLACES[0]
    found ^= found >> np.uint64(29)
    return np.unique(found)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of every coordinate's permutation of the shingles."""
    short, least = hashes.astype(np.uint32), np.full(SKETCH_BYTES, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 1024):
        values = np.bitwise_xor.outer(MASKS, short[at:at + 1024])
        values *= FACTORS[:, None]
        np.minimum(least, values.min(1), out=least)
    return least


def sketch(least: np.ndarray) -> bytes:
    """One byte for each coordinate; equal values have equal bytes, others one time in 256."""
    return (least * np.uint32(2654435769) >> np.uint32(24)).astype(np.uint8).tobytes()


def profiles(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash`` (equal for equal sets), ``signature`` and ``sketch``."""
    def profile(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = shingles(text)
            mixed = (found ^ (found >> np.uint64(31))) * PLACES[1]
            sums = np.array([found.sum(), mixed.sum()], "<u8")
            least = signature(found)
            yield (doc_id, len(found), sums.tobytes(), *(
                (least[:COORDINATES].view(np.int32).tolist(), sketch(least)) if len(found) else (None, None)))

    return map_rows(documents, ["doc_id", utf8()], profile,
                    "doc_id long, n_shingles long, set_hash binary, signature array<int>, sketch binary")


def shingle_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``node`` and its full set of ``shingles``, for the documents in ``ids``."""
    def collect(rows: Iterable[tuple]) -> Iterator[tuple]:
        for node, text in rows:
            yield node, shingles(text).view(np.int64)

    chosen = documents.select("doc_id", utf8()).join(ids, F.col("doc_id") == F.col("node"), "left_semi")
    return map_rows(chosen, ["doc_id", "text"], collect, "node long, shingles array<long>", rows_per_batch=256)


def posts(classes: DataFrame) -> DataFrame:
    """Candidate classes under the coordinate values to merge: ``node``, ``prefix``, ``common``.

    Values are ordered from rare to frequent.  Two signatures with at least
    ``MATCHES`` collisions share one of the first 64 - MATCHES + 1 values of
    both, and values that no other class has use up places without ever
    matching.  ``common`` grows with how often a class's values occur: the
    text that copies were made from comes before its copies.
    """
    each = classes.select(F.col("doc_id").alias("node"), F.posexplode("signature").alias("at", "value"))
    each = each.select("node", (F.shiftleft(F.col("at").cast("long"), 32)
                                + F.col("value").cast("long") + F.lit(2**31)).alias("key"))
    shared = each.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (each.join(shared, "key").groupBy("node")
               .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
               .where(F.size("keys") >= MATCHES))
    return ordered.select("node", F.slice("keys.key", F.lit(1), F.size("keys") - MATCHES + 1).alias("prefix"),
                          F.aggregate("keys", F.lit(0.0), lambda total, x: total + F.log2(x["n"])).alias("common"))


def collisions(a: Column, b: Column) -> Column:
    """Number of coordinates with the same value in two signatures."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= LINK_PERCENT * (F.size("a_set") + F.size("b_set") - both)).select("a", "b"))


def compare(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Links between components, from rows sorted by family, block and part.

    A block's members (part 0) are indexed by their shingles; each probe (part
    1) then counts what it shares with all of them at once.  One link between
    a probe and a component is enough.
    """
    for _, block in itertools.groupby(rows, key=lambda row: row[:2]):
        members: list[tuple] = []
        index = None
        for _, _, probing, node, component, found in block:
            found = np.asarray(found, np.int64)
            if not probing:
                members.append((node, component, found))
                continue
            if not members:
                break
            if index is None:
                nodes, owners, sets = zip(*members)
                sizes = np.array([len(x) for x in sets])
                owners, values = np.array(owners), np.concatenate(sets)
                order = np.argsort(values)
                index = values[order], np.repeat(np.arange(len(nodes)), sizes)[order]
            first, last = (np.searchsorted(index[0], found, side) for side in ("left", "right"))
            counts = last - first
            hits = np.repeat(last - np.cumsum(counts), counts) + np.arange(counts.sum())
            both = np.bincount(index[1][hits], minlength=len(nodes))
            linked = (100 * both >= LINK_PERCENT * (sizes + len(found) - both)) & (owners != component)
            for other in np.unique(owners[linked]).tolist():
                yield component, other


def meet_by_sketch(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Those members of families that another component's member may be linked with.

    Rows come sorted by family, block and part.  A block's members (part 0) are
    laid side by side, and each probe (part 1) is held against all of them.
    """
    for (family, _), block in itertools.groupby(rows, key=lambda row: row[:2]):
        members: list[tuple] = []
        table = None
        for _, _, probing, node, component, bytes_ in block:
            if not probing:
                members.append((node, component, bytes_))
                continue
            if not members:
                break
            if table is None:
                nodes, owners, sketches = zip(*members)
                owners, met = np.array(owners, np.int64), np.zeros(len(nodes), bool)
                table = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, SKETCH_BYTES).T.copy()
            same = table == np.frombuffer(bytes_, np.uint8)[:, None]
            close = (same.view(np.uint8).sum(0, dtype=np.uint8) >= SKETCH_MATCHES) & (owners != component)
            if close.any():
                met |= close
                yield family, node, component
        if table is not None:
            for at in np.flatnonzero(met).tolist():
                yield family, nodes[at], int(owners[at])


def dealt_in_blocks(rows: DataFrame, size: int, value: str) -> DataFrame:
    """Family members (``probing`` 0) dealt to blocks, and those outside its largest component to every block."""
    blocks = rows.groupBy("family").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    rows = rows.join(blocks, "family")
    columns = ["node", "component", value]
    indexed = rows.select("family", F.pmod(F.hash("node"), "blocks").alias("block"),
                          F.lit(0).alias("probing"), *columns)
    probes = rows.where("component != family").select(
        "family", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.lit(1).alias("probing"), *columns)
    return (indexed.union(probes).repartition("family", "block")
            .sortWithinPartitions("family", "block", "probing"))


def links_between(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between components that meet under a coordinate value.

    A family is the largest component under a value with everything that it
    meets there.  Its members are compared in blocks of bounded size, and those
    outside the largest component are held against every block: first all
    sketches, then the shingle sets of members whose sketch comes close to one
    of another component.
    """
    listed = placed.select("node", "component", F.explode("prefix").alias("key"))
    largest = (listed.groupBy("key", "component").agg(F.count("*").alias("n"))
               .groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts"))
               .where("parts > 1").select("key", F.col("top.component").alias("family")))
    members = listed.join(largest, "key").select("family", "node", "component").distinct()
    sketches = members.join(placed.select("node", "sketch"), "node").checkpoint()
    parts = ["family", "block", "probing", "node", "component"]
    close = map_rows(dealt_in_blocks(sketches, SKETCH_BLOCK, "sketch"), [*parts, "sketch"], meet_by_sketch,
                     "family long, node long, component long").distinct().checkpoint()
    return map_rows(dealt_in_blocks(close.join(sets, "node"), BLOCK_MEMBERS, "shingles"), [*parts, "shingles"],
                    compare, "a long, b long")


def link_classes(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all classes that are linked with another one.

    First each value's most common class is held against all others under the
    value, which joins most copies of a text at a cost linear in their number.
    Then the classes still apart from the largest component under a value are
    held against everything else there, so that no link between components is
    missed; links inside a component could not change the result.
    """
    nodes = (posts(classes).join(classes.select(F.col("doc_id").alias("node"), "signature", "sketch"), "node")
             .checkpoint())
    sets = shingle_sets(documents, nodes.select("node")).checkpoint()
    listed = nodes.select("node", "common", F.explode("prefix").alias("key"))

    centres = listed.groupBy("key").agg(F.max(F.struct("common", "node")).alias("top"), F.count("*").alias("n"))
    stars = (listed.join(centres.where("n > 1"), "key").where(F.col("node") != F.col("top.node"))
             .select(F.col("top.node").alias("a"), F.col("node").alias("b")).distinct())
    signatures = nodes.select("node", "signature")
    stars = (stars.join(signatures.toDF("a", "a_sign"), "a").join(signatures.toDF("b", "b_sign"), "b")
             .where(collisions(F.col("a_sign"), F.col("b_sign")) >= MATCHES).select("a", "b"))
    first = components(confirmed(stars, sets))

    placed = (nodes.join(first, "node", "left")
              .select("node", "prefix", "sketch", F.coalesce("component", "node").alias("component")).checkpoint())
    second = components(links_between(placed, sets))
    owner = placed.select("node", "component")
    return (owner.join(second.toDF("component", "whole"), "component", "left")
            .select("node", F.coalesce("whole", "component").alias("component")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    ``component_id`` is the smallest doc_id reachable by links, and ``kept``
    tells whether it is the document's own.  Fewer words than a shingle has
    are one shingle; null texts and texts without words are linked with
    nothing.  ``doc_id`` must not be null; rows that repeat one share a node.
    """
    each = profiles(documents).checkpoint()
    first = (each.where("n_shingles > 0").groupBy("set_hash", "n_shingles")
             .agg(F.min("doc_id").alias("class_id")))
    classes = each.join(first, (each["doc_id"] == first["class_id"]) & (each["set_hash"] == first["set_hash"]),
                        "left_semi").dropDuplicates(["doc_id"])
    linked = link_classes(documents, classes).checkpoint()
    found = (each.select("doc_id", "n_shingles", "set_hash").join(first, ["set_hash", "n_shingles"], "left")
             .join(linked, F.col("class_id") == F.col("node"), "left"))
    component = F.coalesce("component", "class_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (component == F.col("doc_id")).alias("kept"))
