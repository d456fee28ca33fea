"""Near duplicates: groups of documents that share most of their wording.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more; groups are the connected components of the links.

1. ProbMinHash gives each document a signature. Every shingle sends arrivals of
   a Poisson process, at a rate of its count, to random registers; a register
   keeps the shingle that arrives first, and a shingle stops once all registers
   have earlier ones. Two registers agree with the probability Jaccard
   similarity of the weighted shingles.
2. Documents with the same shingles are one from here on. The registers are cut
   into bands in two ways, and documents that agree in a band share a bucket.
   Bands are long, so that a shared passage alone seldom brings documents together.
3. In each bucket only one document, the pivot, is compared with the others,
   and their similarity is computed exactly. First comes the document that
   meets most others, which in a family of copies is the one they derive from.
   Buckets that still hold several groups get ``PIVOTS`` others in each further
   round, until a round finds no link. Work is thus in proportion to the buckets'
   sizes, not to their pairs.
4. An exact join finds every link between different groups that is left. Two
   linked documents share one of the first shingles of each, in any order that is
   the same for all documents; with rare shingles first, few others share one.
   Most of these pairs share a passage only. The join leaves them out by the parities
   of the two documents, a few bytes that tell how many shingles they differ in at
   least. Outlines, a fraction of the shingles' size, do the same for long documents,
   so few pairs are left to compare.

Only identifiers, hashes, outlines and the shingles of documents to be compared
move through the cluster. Similarities are computed from 32-bit hashes: in two
texts of 1,000 words, different shingles look the same once in 4,000 pairs, which
changes the similarity by 0.001.
"""

from __future__ import annotations

import gc
import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.joins import join_small
from callscope.llm.sampling import hash_sample
from callscope.sources.store import shared_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: At a similarity of 0.8, about 7 pairs in 1,000 agree in no band, and more where one text repeats lines;
#: the exact join finds these. At 0.5, 9 in 10 agree in none.
ROWS = 8
REGISTERS = 128
BANDS = 2 * REGISTERS // ROWS

#: Words whose hashes a task remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 100_000

#: Pivots of a bucket in each round after the first.
PIVOTS = 8

#: Documents in which common shingles are looked for, and how many of these are known. They only
#: decide which shingles come first, never which links are found.
SAMPLED_DOCUMENTS, COMMON_SHINGLES = 10_000, 200_000

#: 64-bit numbers in a document's parity.
PARITY = 8

SIGNED = "doc_id long, same binary, n long, bands array<long>, first array<long>, parity array<long>, outline binary"

ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD],
               np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, remembered until the end of a task."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


HASH_OF = WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one shingle, a text without words has none."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(HASH_OF.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * ODD[3] + hashes[i:len(words) - size + 1 + i]
    return _mix(out)


def signature(elements: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The element that arrives first at each register, by ProbMinHash."""
    earliest, first = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    active, clock, n = np.arange(len(elements)), np.zeros(len(elements)), 0
    while len(active):
        # Few elements send several arrivals at once, to fill the registers in few steps.
        several = max(1, 2 * registers // len(active))
        steps = (np.arange(n + 1, n + several + 1, dtype=np.uint64) * ODD[0])[None, :]
        random = _mix(elements[active, None] + steps)
        gaps = -np.log((random >> np.uint64(11)).astype(float) * 2**-53 + 2**-54) / weights[active, None]
        times = clock[active, None] + np.cumsum(gaps, axis=1)
        register = (_mix(random + ODD[4]) % np.uint64(registers)).astype(np.int64)
        before = earliest.copy()
        np.minimum.at(earliest, register, times)
        won = (times == earliest[register]) & (times < before[register])
        first[register[won]] = np.broadcast_to(elements[active, None], won.shape)[won]
        clock[active] = times[:, -1]
        active = active[times[:, -1] < earliest.max()]
        n += several
    return first


def band_hashes(registers: np.ndarray) -> np.ndarray:
    """Hashes of the bands: runs of neighbouring registers, then registers at equal distances."""
    bands = np.concatenate([registers.reshape(-1, ROWS), registers.reshape(ROWS, -1).T])
    places = (np.arange(BANDS, dtype=np.uint64) + np.uint64(1)) * ODD[0]
    powers = ODD[3] ** np.arange(ROWS, dtype=np.uint64)
    return _mix((_mix(bands) * powers).sum(axis=1, dtype=np.uint64) + places).view(np.int64)


def first_shingles(elements: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The shingles of which a linked document shares one: all but those that it must share, and one more.

    ``elements`` and ``common`` are sorted. Shingles that are not common come first, then those of low counts.
    """
    size = len(elements) - math.ceil(SIMILARITY * len(elements) - 1e-6) + 1 if len(elements) else 0
    if not len(common):
        return elements[:size]
    at = np.minimum(np.searchsorted(common, elements), len(common) - 1)
    count = np.where(common[at] == elements, counts[at], 0)
    return elements[np.argsort(count, kind="stable")[:size]]


def parity(elements: np.ndarray) -> np.ndarray:
    """For each of some values of their last bits, whether the number of shingles is odd."""
    bits = 64 * PARITY
    odd = np.bincount((elements % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def near_parity(a: Column, b: Column, size: Column) -> Column:
    """False only for parities of documents that are not similar; ``size`` is the sum of their sizes.

    Each bit in which parities differ takes a shingle that only one document has.
    """
    differ = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(PARITY)), F.lit(0))
    return (1 + SIMILARITY) * differ <= (1 - SIMILARITY) * size + 1e-6


def outline(elements: np.ndarray) -> np.ndarray:
    """How many shingles begin with each sequence of bits, two to four on average."""
    bits = max(1, len(elements).bit_length() - 2)
    return np.bincount((elements >> np.uint64(64 - bits)).astype(np.int64), minlength=2**bits).astype(np.uint8)


def may_be_similar(a: np.ndarray, b: np.ndarray) -> bool:
    """False only for outlines of documents that are not similar."""
    a, b = sorted((a.astype(np.int64), b.astype(np.int64)), key=len)
    b = b.reshape(len(a), -1).sum(axis=1)
    common = np.minimum(a, b).sum()
    return common >= SIMILARITY * (a.sum() + b.sum() - common)


def _signatures(common: np.ndarray, counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, sizes, bands, first, parities, outlines = [], [], [], [], [], []
            for text in batch.column(1):
                elements, weights = np.unique(shingles(text.as_py()), return_counts=True)
                sizes.append(len(elements))
                same.append(xxhash.xxh3_128_digest(elements.tobytes()))
                first.append(first_shingles(elements, common, counts).view(np.int64))
                parities.append(parity(elements))
                outlines.append(outline(elements).tobytes())
                if len(elements):
                    bands.append(band_hashes(signature(elements, weights.astype(float))))
                else:
                    bands.append(np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(same, pa.binary()), pa.array(sizes, pa.int64()),
                 *(pa.array(x, pa.list_(pa.int64())) for x in (bands, first, parities)), pa.array(outlines, pa.binary())],
                names=["doc_id", "same", "n", "bands", "first", "parity", "outline"])
        HASH_OF.clear()  # Spark keeps the process for later steps

    return sign


def _distinct_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column(1):
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(shingles(text.as_py())).view(np.int64))], names=["shingle"])
    HASH_OF.clear()


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of several sampled documents, sorted, and in how many of these each one is."""
    found = hash_sample(texts, "doc_id", SAMPLED_DOCUMENTS).mapInArrow(_distinct_shingles, "shingle long")
    top = found.groupBy("shingle").count().where("count > 1").orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toArrow()
    common, counts = top["shingle"].to_numpy().view(np.uint64), top["count"].to_numpy()
    order = np.argsort(common)
    return common[order], counts[order]


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique((shingles(text.as_py()) >> np.uint64(32)).astype(np.uint32)).tobytes() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["doc", "shingles"])
    HASH_OF.clear()


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("shingles"), batch.column("pivot_shingles")):
            a, b = np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)
            fits = min(len(a), len(b)) >= SIMILARITY * max(len(a), len(b))
            common = len(np.intersect1d(a, b, assume_unique=True)) if fits else 0
            keep.append(common >= SIMILARITY * (len(a) + len(b) - common))
        yield batch.select(["doc", "pivot"]).filter(pa.array(keep, pa.bool_()))


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [may_be_similar(np.frombuffer(a.as_py(), np.uint8), np.frombuffer(b.as_py(), np.uint8))
                for a, b in zip(batch.column("outline"), batch.column("pivot_outline"))]
        yield batch.select(["doc", "pivot"]).filter(pa.array(keep, pa.bool_()))


def _settled(df: DataFrame) -> DataFrame:
    """``df`` from a checkpoint, with the disk given back that earlier steps took.

    Spark deletes the shuffle files of a step once its driver has collected the
    step's objects, which it may put off until long after the last round.
    """
    stored = df.checkpoint()
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return stored


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared folder and read again, for tables that a loop joins in every round.

    A checkpoint keeps Spark's estimate of a table's size, and a join multiplies
    those of its sides. Over many rounds, the estimate becomes a number so long
    that it fills the driver's memory. That of a file is its size; values are
    written plainly, so that a small file is a small table.
    """
    path = f"{shared_folder(df.sparkSession)}/near-duplicates-{uuid.uuid4().hex}"
    df.write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sets(texts: DataFrame, docs: DataFrame, unique: bool) -> DataFrame:
    """The shingles of some documents. They are large, so they are dealt out anew only where identifiers repeat."""
    sets = join_small(texts, docs, "doc_id").mapInArrow(_shingle_sets, "doc long, shingles binary")
    return _settled(sets if unique else sets.dropDuplicates(["doc"]))


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for links ``a, b``: the smallest node that each node is connected to."""
    ends = F.explode(F.array(*(F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in ("ab", "ba", "aa", "bb"))))
    edges = links.select(ends.alias("end")).select("end.*").distinct().checkpoint()
    roots = edges.groupBy("node").agg(F.min("other").alias("root"))
    while True:
        known = roots.select(F.col("node").alias("other"), "root")
        own = F.max(F.when(F.col("node") == F.col("other"), F.col("root")))
        near = edges.join(known, "other").groupBy("node").agg(F.min("root").alias("via"), own.alias("old"))
        further = roots.select(F.col("node").alias("via"), "root")
        after = _stored(near.join(further, "via").select("node", "old", "root"))
        roots = after.select("node", "root")
        if after.where("root != old").isEmpty():
            return roots


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``doc, pivot`` that are similar. Only the shingles of documents to be compared are shuffled."""
    pivot_sets = join_small(sets.toDF("pivot", "pivot_shingles"), pairs.select("pivot").distinct(), "pivot")
    compared = join_small(sets, pairs, "doc").join(pivot_sets, "pivot")
    return _settled(compared.mapInArrow(_similar, "doc long, pivot long"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after the links have joined some of them."""
    group_of = groups.select("doc", "group")
    joined = links.join(group_of.withColumnRenamed("group", "a"), "doc").join(
        group_of.select(F.col("doc").alias("pivot"), F.col("group").alias("b")), "pivot")
    roots = connected(joined)
    return _stored(groups.join(roots, groups["group"] == roots["node"], "left").select(
        *(F.coalesce("root", "group").alias("group") if c == "group" else c for c in groups.columns)))


def _pairs_between_groups(groups: DataFrame, first: DataFrame) -> DataFrame:
    """All pairs ``doc, pivot`` of different groups that can be similar.

    ``groups`` has ``doc, group, n, parity``, and ``first`` the first shingles of these documents.
    """
    members = groups.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    sized = groups.join(members, "group").checkpoint()
    # Shingles are dealt out once, to be counted and kept where they lie. Most are in one document only.
    here = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    shared = first.select("doc", F.posexplode("first").alias("at", "shingle")).withColumn("docs", here).where("docs > 1")
    met = join_small(shared.drop("docs"), sized, "doc").checkpoint()
    # Of the largest group at a shingle, no two documents are paired; all others meet everyone outside their group.
    largest = met.groupBy("shingle").agg(
        F.min("group").alias("least"), F.max("group").alias("most"), F.max_by("group", F.struct("members", "group")).alias("largest"),
    ).where("least != most").select("shingle", "largest").checkpoint()
    met = join_small(met, largest, "shingle").withColumn("left", F.col("n") - F.col("at")).drop("members", "at")
    others = met.where("group != largest").drop("largest")
    pivots = met.select("shingle", "largest", *(F.col(c).alias(f"pivot_{c}") for c in ("doc", "group", "n", "left", "parity")))
    # What two documents share begins at the first shingle that they share, so no more than the rest can be common.
    fits = (F.least("n", "pivot_n") >= SIMILARITY * F.greatest("n", "pivot_n")) & (
        (1 + SIMILARITY) * F.least("left", "pivot_left") + 1e-6 >= SIMILARITY * (F.col("n") + F.col("pivot_n")))
    once = (F.col("pivot_group") == F.col("largest")) | (F.col("doc") < F.col("pivot_doc"))
    near = near_parity(F.col("parity"), F.col("pivot_parity"), F.col("n") + F.col("pivot_n"))
    return others.join(pivots, "shingle").where((F.col("group") != F.col("pivot_group")) & once & fits & near).select(
        "doc", F.col("pivot_doc").alias("pivot")).distinct().checkpoint()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of every document: ``doc_id, group_id``, the smallest identifier in its group.

    Words are parted by white space. Texts of less than five words are similar
    only if they are equal; null texts count as empty, and all texts without
    words are one group. Rows that repeat an identifier give one row. An empty
    table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = texts.mapInArrow(_signatures(*common_shingles(texts)), SIGNED).checkpoint()
    same = signed.groupBy("same").agg(F.min("doc_id").alias("doc"))
    members = signed.select("doc_id", "same").join(same, "same").select("doc_id", "doc").distinct().checkpoint()

    single = signed.join(same, "same").where("doc_id = doc").select("doc", "n", "bands", "parity").dropDuplicates(["doc"])
    buckets = single.select("doc", F.explode(F.array_distinct("bands")).alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = buckets.join(sizes, "bucket").checkpoint()
    meets = shared.groupBy("doc").agg(F.sum("size").alias("meets"))
    nodes = single.select("doc", "n").join(meets, "doc").checkpoint()
    unique = signed.groupBy("doc_id").count().where("count > 1").isEmpty()
    sets = _sets(texts, nodes.select(F.col("doc").alias("doc_id")), unique)

    groups = nodes.select("doc", F.col("doc").alias("group"), "meets", "n")
    turn = 0
    while True:
        placed = shared.select("bucket", "doc").join(groups, "doc")
        if turn:  # by lot, with more lots for documents that meet many others
            lots = [F.pmod(F.xxhash64("doc", "bucket", F.lit(PIVOTS * turn + i)), F.lit(2**30)) for i in range(PIVOTS)]
            orders = [F.log((lot + 1) / 2**30) / F.col("meets") for lot in lots]
        else:
            orders = [F.col("meets") + F.pmod(F.xxhash64("doc"), F.lit(2**20)) / 2**20]
        pivots = placed.groupBy("bucket").agg(
            F.array(*(F.struct(F.max_by("doc", o).alias("pivot"), F.max_by("group", o).alias("pivot_group"), F.max_by("n", o).alias("n"))
                      for o in orders)).alias("pivots"),
            F.min("group").alias("least"), F.max("group").alias("most"),
        ).where("least != most").select("bucket", "pivots")
        # Within a large group that has been found, nothing is left to compare.
        others = F.filter("pivots", lambda p: (F.col("group") != p["pivot_group"]) & (
            F.least("n", p["n"]) >= SIMILARITY * F.greatest("n", p["n"])))
        pairs = placed.join(pivots, "bucket").select("doc", F.explode(F.array_distinct(
            F.transform(others, lambda p: p["pivot"]))).alias("pivot")).distinct().checkpoint()
        links = _links(pairs, sets)
        turn += 1
        if links.isEmpty():
            break
        groups = _joined(groups, links)

    everyone = single.select("doc", "n", "parity").join(groups.select("doc", "group"), "doc", "left").select(
        "doc", F.coalesce("group", "doc").alias("group"), "n", "parity").checkpoint()
    copies = members.select(F.col("doc_id").alias("doc")).join(everyone, "doc", "left_anti").distinct().checkpoint()
    pairs = _pairs_between_groups(everyone, join_small(
        signed.select(F.col("doc_id").alias("doc"), "first"), copies, "doc", "left_anti"))
    outlines = signed.select(F.col("doc_id").alias("doc"), "outline").dropDuplicates(["doc"])
    pairs = pairs.join(outlines, "doc").join(outlines.toDF("pivot", "pivot_outline"), "pivot").mapInArrow(
        _possible, "doc long, pivot long").checkpoint()
    compared = pairs.select(F.explode(F.array("doc", "pivot")).alias("doc_id")).distinct()
    links = _links(pairs, _sets(texts, compared, unique))
    groups = _joined(everyone, links)
    return members.join(groups.select("doc", "group"), "doc", "left").select(
        "doc_id", F.coalesce("group", "doc").alias("group_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: of each group, the one with the smallest identifier.

    All columns are kept as they are. Of rows that repeat an identifier, one stays.
    """
    keep = near_duplicate_groups(docs).where("doc_id = group_id").select(F.col("doc_id").alias("_keep"))
    return docs.join(keep, docs["doc_id"] == keep["_keep"], "left_semi").dropDuplicates(["doc_id"])
