"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint takes the majority of each bit over the
XXH64 hashes of its word shingles.  Documents link when their fingerprints
differ in at most ``radius`` bits; groups are the connected components.

Links are found without comparing all pairs.  Every bit position gets a
vector of ``radius + 1`` bits, and every nonzero vector v gives one mask: the
positions whose vector has an odd product with v.  At most ``radius``
differing positions never span the whole space, so some v is orthogonal to
all of them, and the two fingerprints agree on all bits of that mask.  Equal
masked values therefore meet every pair within the radius at least once.

A value shared by more than ``bucket`` different fingerprints is split again
by covering the bits that its mask leaves free.  The free bits halve each
time, so after a few steps no larger group can exist.  Nothing is dropped.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.texts import map_rows, saved, utf8
from tellerflow.operators.graph import link_components

SEED = 42
BITS = 64


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of UTF-8 text as a signed 64-bit number; 0 when it has no words."""
    parts = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not parts:
        return 0
    if len(parts) <= words:
        shingles = [b" ".join(parts)]
    else:
        shingles = map(b" ".join, zip(*[parts[i:] for i in range(words)]))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), dtype=np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    major = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(major.view("<i8")[0])


def with_fingerprints(docs: DataFrame, doc_id: str, text: str, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row; a NULL text counts as empty."""
    rows = docs.select(F.col(doc_id).cast("long"), utf8(text))
    return map_rows(
        rows, lambda part: {"doc_id": [r[0] for r in part],
                            "fingerprint": [fingerprint(r[1], words) for r in part]},
        "doc_id long, fingerprint long", text_at=1)


def covering_masks(fixed: int, radius: int) -> list[int]:
    """Masks over the bits outside ``fixed``, each joined with ``fixed``.

    Any two values that agree on ``fixed`` and differ in at most ``radius``
    bits agree on all bits of at least one mask.
    """
    free = [i for i in range(BITS) if not fixed >> i & 1]
    vectors = 2 ** (radius + 1) - 1
    return [fixed | sum(1 << bit for at, bit in enumerate(free)
                        if ((1 + at % vectors) & v).bit_count() & 1)
            for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _stars(values: list[int], radius: int) -> tuple[list[int], list[int]]:
    """Links that connect the same values as all pairs within the radius would."""
    left = np.array(values, dtype=np.int64)
    nodes, roots = [], []
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        for value in reached:
            near = np.bitwise_count((left ^ value).view(np.uint64)) <= radius
            if near.any():
                reached.extend(left[near])
                left = left[~near]
        nodes += [int(x) for x in reached[1:]]
        roots += [int(root)] * (len(reached) - 1)
    return nodes, roots


def near_links(prints: DataFrame, radius: int = 3, bucket: int = 1024) -> DataFrame:
    """(node, root) links between different fingerprints that join all within the radius."""
    spark = prints.sparkSession

    def stars(part):
        found = [_stars(r[0], radius) for r in part]
        return {"node": [x for f in found for x in f[0]], "root": [x for f in found for x in f[1]]}

    level = prints.select("fingerprint").distinct().withColumn("fixed", F.lit(0).cast("long"))
    fixed, links = [0], None
    while fixed:
        masks = spark.createDataFrame(
            [(_signed(f), [_signed(m) for m in covering_masks(f, radius)]) for f in fixed],
            "fixed long, masks array<long>")
        keyed = (level.join(F.broadcast(masks), "fixed")  # at most 15 ** 3 masks by construction
                 .select("fingerprint", F.explode("masks").alias("mask"))
                 .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        sizes = (keyed.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n"))
                 .filter(F.col("n") > 1))
        shared = saved(keyed.join(sizes, ["mask", "value"]), "simhash")
        groups = (shared.filter(F.col("n") <= bucket).groupBy("mask", "value")
                  .agg(F.collect_list("fingerprint").alias("all")).select("all"))
        found = map_rows(groups, stars, "node long, root long")
        links = found if links is None else links.unionByName(found)
        level = shared.filter(F.col("n") > bucket).select(
            "fingerprint", F.col("mask").alias("fixed")).distinct()
        fixed = [r[0] % (1 << BITS) for r in level.select("fixed").distinct().collect()]
    return links


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id reachable through links, the
    document's own included.  Documents without words (NULL, empty, blank)
    have fingerprint 0 and link like any other.  Rows that repeat an id keep
    a row each; a NULL id takes part in links but never names a group that
    has another id.  Other columns of ``docs`` play no part.
    """
    prints = saved(with_fingerprints(docs, doc_id, text, words), "simhash")
    roots = link_components(near_links(prints, radius), "node", "root")
    per_print = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
                 .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                 .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = per_print.groupBy("root").agg(F.min("first").alias("component_id"))
    members = per_print.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.

    Rows are told apart by id and text together, so different texts stay when
    they share an id or have none.  Rows equal in both are copies, and one stays.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{n}`") for n in docs.columns]).alias("_row"), "doc_id",
                        "text", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text").alias("_key"))
    groups = near_duplicates(keyed, "_key", words=words, radius=radius).select(
        F.col("doc_id").alias("_key"), "component_id").distinct()
    ids = keyed.groupBy("_key").agg(F.min("doc_id").alias("id"))
    kept = (groups.join(ids, "_key").groupBy("component_id")
            .agg(F.min(F.struct(F.col("id").isNull(), "id", "_key")).alias("first"))
            .select(F.col("first._key").alias("_key")))
    found = keyed.select("_key", "_row").dropDuplicates(["_key"]).join(kept, "_key", "left_semi")
    return found.select(*[F.col(f"_row.`{n}`").alias(n) for n in docs.columns])
