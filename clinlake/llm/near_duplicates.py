"""Texts that share most of their word shingles, and the groups that such links form.

Texts with equal shingle sets are joined first. For the rest, a tile holds texts of
similar size that share a rare shingle. Within a tile, the bits in which two hashed
bitmaps differ bound the overlap from above; what remains is decided by intersecting
the sorted shingle arrays.

Tiles stay small although some passages stand in a third of all texts: each text
enters only the tiles of its rarest shingles, as many as a partner cannot all lack. Texts of
``SKETCH`` shingles or more are compared on a fixed fraction of the hash space with
``SKETCH`` shingles at least; there, a linked pair lacks a common tile with a
probability below 1e-10. Smaller texts lose no link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.batches import TO_LOWER, slices, texts
from clinlake.llm.components import components
from clinlake.llm.storage import stored

WORDS = 5
PERCENT = 80
SKETCH = 64
#: Share of a sketch that partners have in common at least; in whole sets it is PERCENT.
SKETCH_SHARE = 40
BITS = 512
#: Ids that are sent to all tasks at most; more go through a shuffle.
SENT_IDS = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, size: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words; a shorter text is one shingle."""
    words = text.translate(TO_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ (out >> np.uint64(29))) * _MIX + hashes[k : k + len(out)]
    out = (out ^ (out >> np.uint64(32))) * _MIX
    return np.unique(out ^ (out >> np.uint64(29)))


def linked(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return bool(common) and 100 * common >= percent * (len(a) + len(b) - common)


def _level(n: int) -> int:
    """Halvings of the hash space after which SKETCH to 2 * SKETCH of n shingles are left."""
    return max(0, (n // SKETCH).bit_length() - 1)


def shingle_sets(docs: DataFrame, id_column: str, text: str, percent: int = PERCENT) -> DataFrame:
    """(doc, n, h1, h2, bitmap, sketches): set size, a digest of the set, its parity bitmap, and a sketch for each level."""
    def run(batches):
        for part in slices(batches, text):
            rows = []
            for raw in texts(part, text):
                found = shingles(raw)
                n = len(found)
                digest = xxhash.xxh3_128_digest(found.tobytes())
                bits = np.packbits((np.bincount((found & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1).astype(np.uint8))
                sketches = []
                for level in sorted({_level(n), _level(-(-100 * n // percent))}) if n else []:
                    left = found if not level else found[: np.searchsorted(found, np.uint64(1 << (64 - level)))]
                    sketches.append({"level": level, "tokens": left.view(np.int64)})
                rows.append((n, *np.frombuffer(digest, np.int64).tolist(), bits.view(np.int64), sketches))
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64()), pa.list_(pa.struct([("level", pa.int32()), ("tokens", pa.list_(pa.int64()))]))]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))],
                names=["doc", "n", "h1", "h2", "bitmap", "sketches"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc"), text).mapInArrow(
        run, f"doc {kind}, n long, h1 long, h2 long, bitmap array<long>, sketches array<struct<level:int,tokens:array<long>>>")


def tiles(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(level, token, doc, n, bitmap): the tiles that each set enters, those with one member left out."""
    tokens = (sets.select("doc", F.explode("sketches").alias("s"))
              .select("doc", F.col("s.level").alias("level"), F.size("s.tokens").alias("size"), F.explode("s.tokens").alias("token")))
    known = tokens.groupBy("level", "token").agg(F.count("*").alias("holders"), F.min("doc").alias("one")).filter("holders > 1")
    shared = tokens.join(known.select("level", "token", "holders"), ["level", "token"])
    share = F.when(F.col("level") == 0, F.lit(percent)).otherwise(F.lit(SKETCH_SHARE))
    needed = F.col("size") - F.ceil(F.col("size") * share / 100) + 1
    # shingles that no other set holds are the rarest: they fill the first places
    left = (needed - (F.col("size") - F.size("held"))).cast("int")
    rarest = (shared.groupBy("doc", "level", "size").agg(F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("held"))
              .filter(left > 0).select("doc", "level", F.explode(F.slice("held", F.lit(1), left)).alias("t"))
              .select("doc", "level", "t.token"))
    return rarest.join(sets.select("doc", "n", "bitmap"), "doc")


def differing_bits():
    """In how many bits the bitmaps of members x and y differ."""
    return sum(F.bit_count(F.col("x.bitmap")[i].bitwiseXOR(F.col("y.bitmap")[i])) for i in range(BITS // 64))


def may_link(percent: int):
    """Whether sizes and bitmaps of members x and y leave room for a link."""
    total = F.col("x.n") + F.col("y.n")
    # differing bits <= differing shingles <= (1 - s) / (1 + s) of both sizes together
    return ((100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
            & (differing_bits() * (100 + percent) <= total * (100 - percent)))


def mixed_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of tiles that still hold several groups, with their own ``component`` and the largest of the tile, ``main``."""
    placed = stored(members.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
                    .withColumn("component", F.coalesce("component", "doc")), "placed")
    sizes = placed.groupBy("level", "token", "component").count()
    main = (sizes.groupBy("level", "token").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
            .filter("parts > 1").drop("parts"))
    return placed.join(main, ["level", "token"])


def hub_pairs(mixed: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each member outside its tile's main group with one member inside (a, b), as far as one may link.

    Every tile offers one hub, another in each turn; of the hubs in all its tiles,
    a member takes that with the most similar bitmap.
    """
    hubs = (mixed.filter("component = main").groupBy("level", "token")
            .agg(F.min_by(F.struct("doc", "n", "bitmap"), F.xxhash64("doc", "token", F.lit(turn))).alias("y")))
    return (mixed.filter("component <> main").alias("x").join(hubs, ["level", "token"]).filter(may_link(percent))
            .groupBy(F.col("x.doc").alias("doc")).agg(F.min_by("y.doc", differing_bits()).alias("hub"))
            .select(F.greatest("doc", "hub").alias("a"), F.least("doc", "hub").alias("b")).distinct())


def with_links(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after further ``links`` (a, b) have joined some of them."""
    stars = groups.filter("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    return stored(components(stars.unionByName(links)), "groups")


def confirmed(pairs: DataFrame, bodies: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough; ``bodies``: doc, body."""
    both = (pairs.join(bodies.select(F.col("doc").alias("a"), F.col("body").alias("body_a")), "a")
            .join(bodies.select(F.col("doc").alias("b"), F.col("body").alias("body_b")), "b").select("a", "b", "body_a", "body_b"))

    def run(batches):
        last: tuple = (None, None)
        for part in slices(batches, "body_a"):
            keep = []
            for a, b in zip(texts(part, "body_a"), texts(part, "body_b"), strict=True):
                if last[0] != b:  # many pairs in a row share their second text
                    last = (b, shingles(b))
                keep.append(linked(shingles(a), last[1], percent))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(run, both.select("a", "b").schema)


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """(id, n_shingles, component_id) for each row: set size, and the least id that links lead to.

    Links join texts whose sets overlap by ``percent`` of their union. Texts
    without words, null ones among them, link with nothing. Rows with a null id
    have no component and link nothing. Rows that share an id are one document.
    """
    sets = stored(shingle_sets(docs, id_column, text, percent), "shingle-sets")
    able = sets.filter("n > 0 and doc is not null")
    classes = able.groupBy("h1", "h2").agg(F.min("doc").alias("class"))
    chosen = stored(able.join(classes, ["h1", "h2"]).filter("doc = class").dropDuplicates(["doc"]).select("doc", "n", "bitmap", "sketches"), "distinct-sets")
    members = stored(tiles(chosen, percent), "tiles")
    known = members.select("doc").distinct()
    known = F.broadcast(known) if known.count() <= SENT_IDS else known
    bodies = stored(docs.select(F.col(id_column).alias("doc"), F.col(text).alias("body")).join(known, "doc"), "tile-texts")

    # each member against one that it shares a tile with: the first of the tile, the least over its tiles
    firsts = members.groupBy("level", "token").agg(F.min("doc").alias("hub"))
    near = (members.join(firsts, ["level", "token"]).filter("hub < doc").groupBy("doc").agg(F.min("hub").alias("hub")))
    links = stored(confirmed(near.select(F.col("doc").alias("a"), F.col("hub").alias("b")), bodies, percent), "first-links")
    groups = stored(components(links), "first-groups")

    # near copies of one text may miss their first hub: others are tried as long as a tenth of the tries succeeds
    mixed, turn = mixed_tiles(members, groups), 0
    while True:
        tried = stored(hub_pairs(mixed, turn, percent), "hub-pairs")
        links = stored(confirmed(tried, bodies, percent), "hub-links")
        found = links.count()
        if found:
            groups = with_links(groups, links)
            mixed = mixed_tiles(mixed.select(members.columns), groups)
        if 10 * found <= tried.count():
            break
        turn += 1

    # then whatever still stands apart in a tile, against all of the tile
    pairs = (mixed.filter("component <> main").alias("x").join(mixed.alias("y"), ["level", "token"])
             .filter((F.col("x.component") != F.col("y.component")) & may_link(percent))
             .select(F.greatest("x.doc", "y.doc").alias("a"), F.least("x.doc", "y.doc").alias("b")).distinct())
    more = stored(confirmed(pairs, bodies, percent), "more-links")
    if not more.isEmpty():
        groups = with_links(groups, more)

    named = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").select("h1", "h2", F.coalesce("component", "class").alias("component"))
    return (sets.select("doc", "n", "h1", "h2").join(named, ["h1", "h2"], "left")
            .select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.when(F.col("doc").isNotNull(), F.col("component"))).otherwise(F.col("doc")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the row of least id of each group; rows without an id or a group of their own all stay."""
    gone = duplicate_groups(docs, id_column, text).filter(F.col("component_id") < F.col(id_column)).select(id_column)
    return docs.join(gone, id_column, "left_anti")


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of shingles and near-duplicate group of every document."""
    return duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
