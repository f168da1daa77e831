"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

1. Every text becomes a set of word shingles and a signature of 64 coordinates. Documents with equal sets form a
   class, which the smallest ``doc_id`` stands for from here on.
2. Classes are posted under each of their (coordinate, value) pairs. Two signatures that agree in at least T of k
   coordinates must share a pair among the k - T + 1 rarest of either one, so only that prefix is posted. Pairs that
   no other class has are skipped, and so are all but one of several pairs that the same classes have.
3. Within each posting list, signatures are compared: only classes that agree in T coordinates fall into one family. No
   text has moved so far, and documents that merely share a phrase stay apart.
4. A family is split into blocks of bounded size, and every two blocks whose set sizes allow a link are compared in one
   task on the full sets. It skips pairs already connected and returns a spanning forest, so no table ever holds all
   pairs of a family. Long posting lists are split in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from candlelab.llm.components import components
from candlelab.llm.shingles import WordHashes, permutations, shingle_set, signature
from candlelab.llm.staging import map_slices, stage

COORDINATES = 64
# A block of a family holds about this many texts, and about this many shingles.
BLOCK_TEXTS = 400
BLOCK_SHINGLES = 1_000_000
# A block of a posting list holds about this many signatures.
BLOCK_SIGNATURES = 4_000


def least_collisions(percent: int, k: int = COORDINATES) -> int:
    """Coordinates in which two sets at the similarity threshold agree, less 3.7 standard deviations."""
    p = percent / 100
    return max(1, math.floor(k * p - 3.7 * math.sqrt(k * p * (1 - p))))


def sketch_texts(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, signature, brief`` of every row; texts without words have neither key nor signature."""

    def step():
        hashes, (multipliers, offsets) = WordHashes(), permutations(COORDINATES)

        def sketched(batch: pa.RecordBatch) -> dict:
            sets = [shingle_set(t, width, hashes) for t in batch.column("text").to_pylist()]
            signatures = [signature(s, multipliers, offsets) if len(s) else None for s in sets]
            return {
                "doc_id": batch.column("doc_id"),
                "n_shingles": list(map(len, sets)),
                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "signature": signatures,
                # The middle 16 bits of each coordinate: enough to count collisions by.
                "brief": [None if s is None else (s >> 24).astype(np.uint16).tobytes() for s in signatures],
            }

        return sketched

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, set_key binary, signature array<bigint>, brief binary"
    return map_slices(docs.select("doc_id", "text"), step, schema)


def shared_prefixes(classes: DataFrame, collisions: int) -> DataFrame:
    """``doc_id, pair``: the postings of each class's rarest (coordinate, value) pairs that another class has too."""
    posts = classes.select("doc_id", F.explode("signature").alias("pair"))
    common = posts.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1")
    shared = posts.join(common, "pair")
    one_class = Window.partitionBy("doc_id")
    # Unshared pairs come first in the order, as they are the rarest.
    rank = COORDINATES - F.count("*").over(one_class) + F.row_number().over(one_class.orderBy("n", "pair"))
    return shared.withColumn("rank", rank).where(F.col("rank") <= COORDINATES - collisions + 1).select("doc_id", "pair")


def merged_postings(prefixes: DataFrame) -> DataFrame:
    """``doc_id, family, texts``: the posting lists of at least two classes, each set of classes once; ``texts`` is its size."""
    lists = prefixes.groupBy("pair").agg(F.count("*").alias("texts"), F.bit_xor(F.xxhash64("doc_id")).alias("members")).where("texts > 1")
    chosen = lists.groupBy("texts", "members").agg(F.min("pair").alias("pair")).select("pair", "texts")
    return prefixes.join(chosen, "pair").select("doc_id", F.col("pair").alias("family"), "texts")


def assign_blocks(members: DataFrame, percent: int, block_texts: int, block_shingles: int) -> DataFrame:
    """``doc_id, left_block, right_block, is_left``: every comparison of two blocks that a class takes part in.

    ``members`` holds ``doc_id, family, n_shingles``. Large families are split by set size into bands so wide that
    only sets of the same or the next band can be similar enough, and bands into blocks by a hash of ``doc_id``.
    """
    size = [F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles")]
    blocks = F.greatest(F.ceil(F.col("texts") / block_texts), F.ceil(F.col("shingles") / block_shingles)).cast("int")
    families = members.groupBy("family").agg(*size).where("texts > 1").select("family", (blocks > 1).alias("is_large"))
    band = F.floor(F.log("n_shingles") / (1e-6 - math.log(percent / 100))).cast("int")
    placed = members.join(families, "family").withColumn("band", F.when(F.col("is_large"), band).otherwise(0))
    bands = placed.groupBy("family", "band").agg(*size).select("family", "band", blocks.alias("blocks"))
    for name, shift in (("before", 1), ("after", -1)):
        near = bands.select("family", (F.col("band") + shift).alias("band"), F.col("blocks").alias(name))
        bands = bands.join(near, ["family", "band"], "left")

    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")

    def others(n: str, shift: int):
        """The blocks of a band, or none where the band is empty."""
        ids = F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(ids, lambda i: F.struct((F.col("band") + shift).alias("band"), i.alias("block")))

    mine = F.struct("band", "block")
    met = F.explode(F.concat(others("before", -1), others("blocks", 0), others("after", 1))).alias("met")
    placed = placed.join(bands, ["family", "band"]).withColumn("block", own).select("doc_id", "family", mine.alias("mine"), met)
    left, right = F.least("mine", "met"), F.greatest("mine", "met")
    return placed.select("doc_id", F.struct("family", left, right).alias("meeting"), (F.col("mine") == left).alias("is_left"))


def in_meetings(members: DataFrame) -> DataFrame:
    """Cluster classes by the meeting of two blocks that they take part in, as ``meeting_key, is_left, one_block``."""
    one_block = F.col("meeting.col2") == F.col("meeting.col3")
    rows = members.select(*[c for c in members.columns if c != "meeting"], one_block.alias("one_block"), F.xxhash64("meeting").alias("meeting_key"))
    # In order of ids, groups found in several meetings are linked through the same class, and their links coincide.
    return rows.repartition("meeting_key").sortWithinPartitions("meeting_key", "doc_id")


def forest(signatures: np.ndarray, is_left: np.ndarray | None, collisions: int, confirm: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of the links among some classes; with ``is_left``, of those between left and right ones.

    Classes that agree in ``collisions`` coordinates are linked if ``confirm`` returns them.
    """
    found, root = [], np.arange(len(signatures))
    for i in range(len(signatures)):
        partners = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
        if is_left is not None:
            partners = partners[is_left[partners] != is_left[i]]
        if len(partners):
            partners = partners[(signatures[partners] == signatures[i]).sum(axis=1) >= collisions]
        for lo in range(0, len(partners), 64):
            for j in confirm(i, partners[lo : lo + 64]):
                if root[j] != root[i]:
                    found.append((i, int(j)))
                    root[root == root[j]] = root[i]
    return found


def similar_sets(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which of some sets have at least ``percent`` hundredths in common with set ``i``."""

    def confirm(i: int, some: np.ndarray) -> np.ndarray:
        one, joined = sets[i], np.concatenate([sets[j] for j in some])
        hit = one[np.minimum(np.searchsorted(one, joined), len(one) - 1)] == joined
        sizes = np.array([len(sets[j]) for j in some])
        both = np.add.reduceat(hit, np.cumsum(sizes) - sizes, dtype=np.int64)
        return some[100 * both >= percent * (len(one) + sizes - both)]

    return confirm


def compare_meetings(rows: DataFrame, collisions: int, percent: int = 0, width: int = 0) -> DataFrame:
    """Links ``a, b`` found within each meeting; ``rows`` are clustered by it.

    With ``width``, links are confirmed on the shingle sets of ``text``; without it, signatures decide alone.
    """
    id_type = rows.schema["doc_id"].dataType
    out = pa.schema([("a", to_arrow_type(id_type)), ("b", to_arrow_type(id_type))])
    names = ["doc_id", "brief", "is_left", "one_block"] + ["text"] * bool(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def compared(group: list[tuple]) -> pa.RecordBatch:
            ids, briefs, is_left, one_block, *texts = zip(*group)
            confirm = similar_sets([shingle_set(t, width, hashes) for t in texts[0]], percent) if width else lambda i, some: some
            signatures = np.frombuffer(b"".join(briefs), np.uint16).reshape(len(ids), COORDINATES)
            pairs = forest(signatures, None if one_block[0] else np.array(is_left), collisions, confirm)
            return pa.RecordBatch.from_arrays([pa.array([ids[p[k]] for p in pairs], out[k].type) for k in (0, 1)], schema=out)

        current, group = None, []
        for batch in batches:
            keys = batch.column("meeting_key").to_pylist()
            columns = [batch.column(c) for c in names]
            for i, key in enumerate(keys):
                if key != current and group:
                    yield compared(group)
                    group = []
                current = key
                group.append(tuple(c[i].as_py() for c in columns))
        if group:
            yield compared(group)

    return rows.drop(*set(rows.columns) - {*names, "meeting_key"}).mapInArrow(run, f"a {id_type.simpleString()}, b {id_type.simpleString()}")


def find_families(classes: DataFrame, percent: int, collisions: int) -> DataFrame:
    """``node, component``: classes connected by signatures that agree in at least ``collisions`` coordinates."""
    prefixes = stage(shared_prefixes(classes, collisions), "shared-prefixes")
    posted = stage(merged_postings(prefixes), "posting-lists")
    short = posted.where(F.col("texts") <= BLOCK_SIGNATURES)
    short = short.select("doc_id", F.struct("family", F.lit(0).alias("col2"), F.lit(0).alias("col3")).alias("meeting"), F.lit(True).alias("is_left"))
    long = posted.where(F.col("texts") > BLOCK_SIGNATURES).join(classes.select("doc_id", "n_shingles"), "doc_id")
    long = assign_blocks(long.select("doc_id", "family", "n_shingles"), percent, BLOCK_SIGNATURES, 1 << 60)
    briefs = classes.select("doc_id", "brief")
    meetings = [in_meetings(part.join(briefs, "doc_id")) for part in (short, long)]
    found = [compare_meetings(m, collisions) for m in meetings]
    return components(found[0].union(found[1]))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` hundredths.

    Returns ``doc_id, n_shingles, component_id, kept`` per row: ``component_id`` is the smallest ``doc_id`` that links
    lead to, and ``kept`` marks the document bearing it. Null and empty texts, and texts without words, have no
    shingles and stay alone. Rows that share a ``doc_id`` are one document with several texts. A row without
    ``doc_id`` is kept only if no document with an id has its set. Extra columns are ignored.
    """
    collisions = least_collisions(percent)
    sketches = stage(sketch_texts(docs, width), "sketches")
    first = [F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), *[F.first(c).alias(c) for c in ("signature", "brief")]]
    classes = stage(sketches.where("n_shingles > 0").groupBy("set_key").agg(*first), "shingle-classes")

    families = find_families(classes.where("doc_id is not null"), percent, collisions)
    members = classes.join(families, F.col("doc_id") == F.col("node")).select("doc_id", F.col("component").alias("family"), "n_shingles")
    meetings = assign_blocks(stage(members, "families"), percent, BLOCK_TEXTS, BLOCK_SHINGLES).join(classes.select("doc_id", "brief"), "doc_id")
    groups = components(compare_meetings(in_meetings(meetings.join(docs.select("doc_id", "text"), "doc_id")), collisions, percent, width))

    labels = classes.join(groups, F.col("doc_id") == F.col("node"), "left").select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    linked = sketches.where("n_shingles > 0").join(labels, "set_key").select("doc_id", "n_shingles", "component_id")
    alone = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of at least 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=85)
