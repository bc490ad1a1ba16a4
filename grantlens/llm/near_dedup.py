"""Near-duplicate documents: banded MinHash candidates with sequential Bayesian verification.

1. Each text becomes its set of distinct word shingles; texts with equal sets are one from
   here on, however many there are.
2. MinHash signatures are cut into bands; sets that agree in a band lie in one bucket.
3. A bucket's members are first compared with its hub only: the member that meets most others in
   all its buckets, which is close to the text that the others were copied from. What hangs
   together afterwards is not compared again.
4. Each of the rest knows what it has in common with its hub, and how many further shingles no other
   set has. That bounds what two members can have in common, so that most pairs of unlinked
   copies are ruled out by these numbers alone. What is still open meets 64 members of its bucket in the next
   pass, then 4,096, and so on, until every member has been among them.
5. A comparison reads the signatures batch by batch and ends as soon as the posterior
   probability of enough similarity falls below the chosen miss probability. Survivors are
   verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.staging import stage
from grantlens.llm.words import hash_words, mix, shingles, slices
from grantlens.operators.graphs import connected_components

#: Signature positions in a band.
ROWS = 5
#: Highest probability that a pair of just the wanted similarity shares no band.
UNSEEN = 2e-5
#: Signature positions that a comparison reads before each decision.
BATCH = 20
#: Up to so many members, all of a bucket are compared at once.
FEW = 4
#: Members that the others of a bucket meet in the second pass; in each further one, so many times more.
PIVOTS = 64
#: Bits of the bitmap that marks candidates.
MARKS = 1 << 25
#: Of each member: its shingles, those it shares with the hub, and the others that any further set has too.
_LIMITS = ("n", "held", "spare")
_SKETCH = "id long, set_a long, set_b long, n_shingles long, bands array<long>"


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.85,
                    shingle_words: int = 5, miss_probability: float = 1e-6) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    Words are runs of non-white-space, A-Z in lower case. Returns one row per input row:
    doc_id, n_shingles, component_id (smallest id reachable over links) and kept (the
    document is its component's smallest). Null, empty and blank texts have no shingles and
    link with nothing; a text of fewer words than a shingle is one shingle. Rows without an
    id come back with a null component and are kept. Rows that repeat an id share a component. Other columns
    are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bands = band_count(similarity)
    sketches = stage(texts.mapInArrow(lambda b: _sketch(b, shingle_words, bands), _SKETCH), "sketches")
    # equal sets have equal bands
    sets = stage(sketches.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b", "n_shingles")
                 .agg(F.min("id").alias("node"), F.first("bands").alias("bands")), "distinct-sets")
    members = stage(_colliding(sets), "members")
    wanted = texts.sparkSession.sparkContext.broadcast(_marks(members))
    full = stage(texts.where("id is not null").mapInArrow(
        lambda b: _full_sets(b, shingle_words, bands, wanted.value), "node long, signature binary, shingles binary"), "sets")
    components = _link(members.select("node", "central", F.explode("open").alias("band")), full, similarity, miss_probability)
    firsts = sets.drop("bands").join(components, "node", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    found = sketches.drop("bands").join(stage(firsts, "components"), ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def band_count(similarity: float) -> int:
    """Fewest bands, in whole batches, that leave a pair of this similarity unseen with UNSEEN or less."""
    batch = BATCH // ROWS
    if similarity >= 1:
        return batch
    return batch * ceil(log(UNSEEN) / log1p(-similarity ** ROWS) / batch)


def _colliding(sets: DataFrame) -> DataFrame:
    """(node, open, central): sets that share bands with others, those bands, and how many sets they meet there in all."""
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = stage(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "shared-bands")
    return banded.join(shared, "band").groupBy("node").agg(F.collect_set("band").alias("open"), F.sum("size").alias("central"))


def _marks(members: DataFrame) -> np.ndarray:
    """Bitmap of fixed size with the hashed members' ids, so that other texts' sets need not be written.

    Ids may share a bit: that only writes a set too many.
    """
    # the remainder first, as the product with a large id would overflow
    bit = F.pmod(F.pmod("node", F.lit(MARKS)) * 0x9E3779B1, F.lit(MARKS))
    words = members.select("node").distinct().select(F.floor(bit / 32).cast("int").alias("word"), (bit % 32).alias("bit"))
    table = words.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, cast(bit as int)))").alias("bits")).toArrow()
    marks = np.zeros(MARKS // 32, np.uint32)
    marks[table["word"].to_numpy()] = table["bits"].to_numpy()
    return marks


def _link(members: DataFrame, full: DataFrame, similarity: float, miss: float) -> DataFrame:
    """(node, component) over all verified links between sets that share a band.

    members: node, central and band, a row for each band that a set shares.
    """
    components = members.sparkSession.createDataFrame([], "node long, component long")
    members = members.withColumns({"component": F.col("node"), **dict.fromkeys(_LIMITS, F.lit(0))})
    # what each pair may have in common at most
    common = F.least("x.held", "y.held") + F.least("x.spare", "y.spare")
    enough = common * (1 + similarity) >= (F.col("x.n") + F.col("y.n")) * similarity - 1e-6
    turn = 0
    while True:
        buckets = stage(_open_buckets(members), "open-buckets")
        if turn == 1 and not buckets.isEmpty():
            members = stage(_that_may_link(members.join(buckets.select("band"), "band"), full, similarity), "may-link")
            buckets = stage(_open_buckets(members), "open-buckets")
        if buckets.isEmpty():
            return components
        chosen = (F.col("node") == F.col("hub")) if turn == 0 else _share(F.col("node")) * F.col("size") < PIVOTS ** turn
        # written, so that Spark can split the join where a bucket is large
        met = stage(members.join(buckets, "band").withColumn("pivot", (F.col("size") <= FEW) | chosen), "met")
        pairs = met.alias("x").join(met.where("pivot").alias("y"), "band").where(
            "x.component != y.component and (not x.pivot or x.node < y.node)").where(enough)
        links = _verified(pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct(),
                          full, similarity, miss)
        if not links.isEmpty():
            components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
        # all others have met the pivots now, and a bucket in one component stays so
        left = met.where("not pivot").select("node", "central", "band", *_LIMITS, *(["hub"] if turn == 0 else []))
        members = left.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        turn += 1


def _open_buckets(placed: DataFrame) -> DataFrame:
    """(band, size, hub) of the buckets that hold more than one component."""
    buckets = placed.groupBy("band").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.max(F.struct("central", -F.col("node"))).alias("hub"))
    return buckets.where("low < high").select("band", "size", (-F.col("hub.col2")).alias("hub"))


def _that_may_link(members: DataFrame, full: DataFrame, similarity: float) -> DataFrame:
    """Members with the numbers in _LIMITS, without those that are too much on their own for any other of their bucket.

    members: node, central, component, band and its hub.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, own in zip(batch["node"], batch["shingles"], strict=True):
                own = np.frombuffer(own.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), node.as_py())), pa.array(own)], ["node", "shingle"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held = [], []
            for node, hub in zip(batch["shingles"], batch["hub_shingles"], strict=True):
                node, hub = (np.frombuffer(x.as_buffer(), np.int64) for x in (node, hub))
                sizes.append(len(node))
                held.append(len(np.intersect1d(node, hub, assume_unique=True)))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["hub"], pa.array(sizes, pa.int64()), pa.array(held, pa.int64())],
                                             ["node", "hub", "n", "held"])

    known = stage(members.select("node", "hub").distinct(), "hubs")
    nodes = known.select("node").union(known.select("hub")).distinct()
    holders = (full.join(nodes, "node", "left_semi").mapInArrow(spread, "node long, shingle long")
               .groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last")))
    own = holders.where("node = last").groupBy("node").agg(F.count("*").alias("own"))
    # rows that repeat an id may have several sets: the loosest numbers hold for all
    sets = full.select("node", "shingles")
    held = (known.join(sets, "node").join(sets.toDF("hub", "hub_shingles"), "hub").mapInArrow(compare, "node long, hub long, n long, held long")
            .groupBy("node", "hub").agg(F.min("n").alias("n"), F.max("held").alias("held"), F.max(F.col("n") - F.col("held")).alias("spare"),
                                        F.count("*").alias("sets")))
    alone = F.when(F.col("sets") == 1, F.coalesce("own", F.lit(0))).otherwise(0)
    limits = held.join(own, "node", "left").withColumn("spare", F.col("spare") - alone).drop("own", "sets")
    sized = stage(members.drop(*_LIMITS).join(limits, ["node", "hub"]).drop("hub"), "limits")
    least = stage(sized.groupBy("band").agg(F.min("n").alias("least")), "least")
    return sized.join(least, "band").where(
        (F.col("held") + F.col("spare")) * (1 + similarity) >= (F.col("n") + F.col("least")) * similarity - 1e-6).drop("least")


def _verified(pairs: DataFrame, full: DataFrame, similarity: float, miss: float) -> DataFrame:
    """The pairs (a, b) that are similar enough."""
    a, b = (full.select(F.col("node").alias(end), F.col("signature").alias(f"sig_{end}"), F.col("shingles").alias(f"set_{end}")) for end in "ab")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _similar(_likely(batch, similarity, miss), similarity)

    return stage(pairs.join(a, "a").join(b, "b").mapInArrow(verify, "a long, b long"), "links")


def _share(node: Column) -> Column:
    """A fixed number from 0 to 1 that decides in which pass ``node`` becomes a pivot."""
    return F.pmod(F.xxhash64(node), F.lit(1 << 30)) / float(1 << 30)


@lru_cache
def _factors(hashes: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(7).integers(0, 1 << 32, (2, hashes), dtype=np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def _signatures(runs: np.ndarray, offsets: np.ndarray, hashes: int) -> np.ndarray:
    """A row of MinHash values for each text, zeros for one without shingles."""
    factors, terms = _factors(hashes)
    rows = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, hashes), np.uint32)
    low = (runs >> np.uint64(32)).astype(np.uint32)
    for k in range(hashes if len(rows) else 0):
        signatures[rows, k] = np.minimum.reduceat(low * factors[k] + terms[k], offsets[:-1][rows])
    return signatures


def _sketch(batches: Iterator[pa.RecordBatch], size: int, bands_each: int) -> Iterator[pa.RecordBatch]:
    spread = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in (part for whole in batches for part in slices(whole, "text")):
        runs, offsets = shingles(hash_words(batch["text"]), size)
        signatures = _signatures(runs, offsets, bands_each * ROWS)
        bands = (signatures.astype(np.uint64).reshape(-1, bands_each, ROWS) * spread).sum(2, dtype=np.uint64)
        bands = mix(bands + np.arange(1, bands_each + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        keys = np.zeros((3, batch.num_rows), np.uint64)
        for i in np.flatnonzero(np.diff(offsets)):
            own = np.unique(runs[offsets[i]:offsets[i + 1]])
            keys[:, i] = own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64), len(own)
        yield pa.RecordBatch.from_arrays([
            batch["id"], *(pa.array(k.view(np.int64)) for k in keys),
            pa.ListArray.from_arrays(np.arange(0, bands.size + 1, bands_each, dtype=np.int32), bands.view(np.int64).ravel()),
        ], ["id", "set_a", "set_b", "n_shingles", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch], size: int, bands_each: int, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Signature and sorted shingles of the marked texts."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        bit = batch["id"].to_numpy() * 0x9E3779B1 % MARKS
        batch = batch.filter(pa.array(marks[bit // 32] >> (bit % 32).astype(np.uint32) & 1 == 1))
        runs, offsets = shingles(hash_words(batch["text"]), size)
        sets = [np.unique(runs[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        short = np.ascontiguousarray(mix(_signatures(runs, offsets, bands_each * ROWS).astype(np.uint64)).astype(np.uint8))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array([row.tobytes() for row in short], pa.binary()), pa.array(sets, pa.binary())],
                                         ["node", "signature", "shingles"])


def least_matches(compared: int, similarity: float, miss: float) -> int:
    """Fewest equal positions among ``compared`` that keep a pair.

    Under a uniform prior, the probability that a pair with m equal positions of n has at
    least the wanted similarity s is that of m or fewer hits in n + 1 draws at s.
    """
    below = 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * similarity ** m * (1 - similarity) ** (compared + 1 - m)
        if below >= miss:
            return m
    return compared


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _likely(batch: pa.RecordBatch, similarity: float, miss: float) -> pa.RecordBatch:
    """Pairs whose signatures don't rule out enough similarity."""
    hashes = band_count(similarity) * ROWS
    a, b = _rows(batch["sig_a"], hashes), _rows(batch["sig_b"], hashes)
    left, equal = np.arange(len(a)), np.zeros(len(a), np.int64)
    for end in range(BATCH, hashes + 1, BATCH):
        equal[left] += (a[left, end - BATCH:end] == b[left, end - BATCH:end]).sum(1)
        left = left[equal[left] >= least_matches(end, similarity, miss)]
    return batch.take(pa.array(left))


def _similar(batch: pa.RecordBatch, similarity: float) -> pa.RecordBatch:
    """Pairs whose full sets are similar enough."""
    percent, linked = round(100 * similarity), []
    for a, b in zip(batch["set_a"], batch["set_b"], strict=True):
        a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
        both = len(np.intersect1d(a, b, assume_unique=True))
        linked.append(100 * both >= percent * (len(a) + len(b) - both))
    return batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
