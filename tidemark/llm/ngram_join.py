"""Similarity join of texts on their word n-grams, by PartEnum signatures.

Two texts link when the Jaccard similarity of their sets of distinct n-grams reaches a
threshold. For two sets of about equal size that means at most ``k`` elements differ. The
domain of n-gram hashes is cut into groups of three parts: with more than ``k / 2`` groups,
one group holds at most one difference, so two of its three parts agree. Each pair of parts
of each group gives one signature, and every linked pair shares at least one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import blocks
from tidemark.llm.components import connected_components as node_components
from tidemark.llm.storage import RunTables
from tidemark.llm.text_arrays import LOWER, integers, mix, split_words, text_slices, word_hashes

NGRAM = 5
#: Link at 100 * intersection >= 80 * union.
PERCENT = 80
PARTS, SUBSETS = 3, ((0, 1), (0, 2), (1, 2))
#: Least parity bits per set, in the first sketch and in the one that also tells large sets apart.
SKETCH_BITS, DETAIL_BITS = 256, 2048
#: A signature that more sets have than this is common.
COMMON = 32
#: Sets of a common signature that one task compares at once.
BLOCK = 1024
#: Bytes of text handled at once. Each needs some dozens of bytes of hashes, which every Python worker keeps.
SLICE_BYTES = 1 << 20
#: N-grams whose signatures one task brings together.
BUCKET_GRAMS = 1 << 20
#: Upper ends of the size bands; each is about half as large again as the one before.
_ENDS = [2, 3, 5]
while _ENDS[-1] < 1 << 40:
    _ENDS.append(-(-_ENDS[-1] * 3 // 2))
BAND_ENDS = np.array(_ENDS)


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, end to end, and their offsets.

    Words are compared with A-Z in lower case. A text of fewer than n words has its whole
    sequence of words as its one element; a text without words has none.
    """
    data = LOWER[data]
    words = split_words(data, offsets)
    hashes, counts = word_hashes(data, words), words.counts
    sizes = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    ends = np.cumsum(sizes)
    first = np.repeat(words.bounds[:-1] - (ends - sizes), sizes) + np.arange(sizes.sum())
    last = np.repeat(words.bounds[1:], sizes)
    grams = np.zeros(len(first), np.uint64)
    padded = np.append(hashes, np.zeros(n, np.uint64))
    for i in range(n):
        grams += np.where(first + i < last, mix(padded[first + i] + np.uint64(i + 1)), np.uint64(0)) * np.uint64(2 * i + 3)
    grams = mix(grams)
    offsets = np.append(0, ends)
    for a, b in zip(offsets[:-1], offsets[1:]):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    new[offsets[:-1][sizes > 0]] = True
    return grams[new], np.append(0, np.cumsum(new))[offsets]


def set_ids(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 63-bit number per set; equal sets have equal numbers."""
    sums = np.append(np.uint64(0), np.cumsum(mix(grams)))
    return (mix(sums[offsets[1:]] - sums[offsets[:-1]]) >> np.uint64(1)).astype(np.int64)


def differences(band: np.ndarray) -> np.ndarray:
    """The most elements in which two linked sets that meet in a band can differ."""
    return (100 - PERCENT) * 2 * (BAND_ENDS[band] - 1) // (100 + PERCENT)


def group_count(band: np.ndarray) -> np.ndarray:
    """Groups of parts in a band: about a seventh more than the pigeonhole needs."""
    return np.ceil(1.15 * (differences(band) // 2 + 1)).astype(np.int64) + 1


def signatures(grams: np.ndarray, offsets: np.ndarray, next_band: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """PartEnum signatures of sets, the number of the set each belongs to, and how many are spare.

    A set shares at least ``spare`` signatures with every set of the band that it links to.

    A set signs for the band of its size and, with ``next_band``, for the one above, if a
    set there can be similar enough. A signature of two empty parts would be shared by
    strangers. It is left out for a set in which more than k / 2 groups have elements in
    two parts: one of these groups then agrees in a signature that isn't empty. Only sets
    with too few such groups sign with empty parts as well, so two of them meet there.
    """
    sizes = np.diff(offsets)
    band = np.searchsorted(BAND_ENDS, sizes, "right") + next_band
    if next_band:
        use = (sizes > 0) & (sizes * 100 // PERCENT >= BAND_ENDS[band - 1])
    else:
        use = sizes > 0
    limit = differences(band)
    use &= limit > 0  # equal sets are one node already
    groups = np.where(use, group_count(band), 0)
    first = np.append(0, np.cumsum(groups))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    kept = use[owner]
    grams, owner = grams[kept], owner[kept]
    # the hashes are sorted, so the elements of a part lie side by side
    part = first[owner] * PARTS + ((grams >> np.uint64(32)) * (groups[owner] * PARTS).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    sums = np.zeros(first[-1] * PARTS, np.uint64)
    if len(part):
        starts = blocks.run_starts(part)
        sums[part[starts]] = np.add.reduceat(mix(grams), starts)
    sums = sums.reshape(-1, PARTS)
    full = sums != 0
    owner = np.repeat(np.arange(len(sizes)), groups)
    number = np.arange(len(owner)) - first[owner]
    solid = np.bincount(owner[full.sum(axis=1) >= 2], minlength=len(sizes))
    weak = (solid * 2 <= limit)[owner]
    # a group with elements in two parts and one difference at most gives a shared signature
    spare = np.where(weak, 0, np.minimum(solid - limit // 2, np.iinfo(np.uint16).max)[owner]).astype(np.uint16)
    keys, owners, spares = [], [], []
    for i, (a, b) in enumerate(SUBSETS):
        emit = full[:, a] | full[:, b] | weak
        seed = (band[owner] * len(SUBSETS) + i).astype(np.uint64) << np.uint64(40)
        keys.append(mix(mix(sums[:, a] + seed + number.astype(np.uint64)) + sums[:, b])[emit])
        owners.append(owner[emit])
        spares.append(spare[emit])
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(spares)


def sketches(grams: np.ndarray, offsets: np.ndarray, bits: int = SKETCH_BITS, per_element: bool = False) -> pa.Array:
    """Parity bits of each set. Sets that differ in k elements differ in at most k bits.

    ``bits`` is a power of two. With ``per_element`` a larger set has as many bits as elements,
    rounded up to a power of two: in fewer, large sets that differ look alike.
    """
    sizes = np.diff(offsets)
    widths = np.full(len(sizes), bits)
    if per_element:
        widths = np.maximum(widths, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    starts = np.append(0, np.cumsum(widths))
    cells = np.repeat(starts[:-1], sizes) + (mix(grams + np.uint64(1)) % np.repeat(widths, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(cells, minlength=starts[-1]) & 1).astype(bool)).tobytes()
    return pa.array([odd[a:b] for a, b in zip(starts[:-1] // 8, starts[1:] // 8)], pa.binary())


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches, "text", SLICE_BYTES):
        grams, bounds = ngram_sets(data, offsets)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(set_ids(grams, bounds))],
            names=["doc_id", "n_shingles", "node"])


OUTLINES, GRAMS = "node long, size long, sketch binary", "node long, grams binary"


def outline(data: np.ndarray, offsets: np.ndarray, bits: int = SKETCH_BITS, per_element: bool = False) -> pa.RecordBatch:
    """The size and sketch of the set of each text."""
    grams, bounds = ngram_sets(data, offsets)
    return pa.RecordBatch.from_arrays(
        [pa.array(set_ids(grams, bounds)), pa.array(np.diff(bounds)), sketches(grams, bounds, bits, per_element)],
        names=["node", "size", "sketch"])


def spell_out(data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    """The elements of the set of each text."""
    grams, bounds = ngram_sets(data, offsets)
    return pa.RecordBatch.from_arrays(
        [pa.array(set_ids(grams, bounds)), pa.array([grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
        names=["node", "grams"])


def entries_that_meet(key: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Numbers of the entries whose key two or more nodes have, one for each key and node."""
    order = np.argsort(key)
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order[1:]] == key[order[:-1]]
    order = order[same[1:] | same[:-1]]
    order = order[np.lexsort((node[order], key[order]))]
    order = order[blocks.run_starts(key[order], node[order])]
    _, inverse, count = np.unique(key[order], return_inverse=True, return_counts=True)
    return order[count[inverse] > 1]


def shared_signatures(docs: DataFrame, grams: int) -> DataFrame:
    """(signature, node, spare) for every signature that two or more different sets have.

    spare is the least number of signatures that the node shares with any set linked to it.
    ``grams``, the size of all sets together, tells how many tasks are needed to keep each small.
    """
    buckets = max(blocks.bucket_count(docs.sparkSession), grams // BUCKET_GRAMS)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, "text", SLICE_BYTES):
            grams, bounds = ngram_sets(data, offsets)
            nodes = set_ids(grams, bounds)
            _, first = np.unique(nodes, return_index=True)
            for next_band in (False, True):
                keys, owner, spare = signatures(grams, bounds, next_band)
                once = np.isin(owner, first)
                if once.any():
                    yield blocks.block_rows(blocks.bucket_of(keys[once], buckets), key=keys[once].astype(np.uint32), node=nodes[owner[once]], spare=spare[once])

    def meet(table: pa.Table) -> pa.Table:
        key, node, spare = blocks.unpack(table, key=np.uint32, node=np.int64, spare=np.uint16)
        order = entries_that_meet(key, node)
        bucket = table.column("bucket")[0].as_py()
        return pa.table({"signature": (np.int64(bucket) << np.int64(32)) | key[order].astype(np.int64),
                         "node": node[order], "spare": spare[order].astype(np.int64)})

    return (docs.select("text").mapInArrow(sign, "bucket int, key binary, node binary, spare binary")
            .groupBy("bucket").applyInArrow(meet, "signature long, node long, spare long"))


def drop_common(shared: DataFrame) -> DataFrame:
    """Leave out signatures that many sets have where no link depends on them.

    A set with fewer common signatures than are spare still meets each of its partners in
    another one. The rest, such as short texts and members of a large group of copies, keep theirs.
    """
    common = shared.groupBy("signature").count().where(F.col("count") > COMMON).select("signature", F.lit(True).alias("common"))
    marked = shared.join(common, "signature", "left")
    safe = (marked.where("common").groupBy("node", "spare").count().where("count < spare")
            .select("node", "spare", F.lit(True).alias("safe")))
    return marked.join(safe, ["node", "spare"], "left").where("common is null or safe is null").select("signature", "node")


def _near(a: np.ndarray, b: np.ndarray, total: np.ndarray) -> np.ndarray:
    """False where the sketches prove that two sets of ``total`` elements aren't linked."""
    apart = np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)
    return apart * (100 + PERCENT) <= (100 - PERCENT) * total


def _folded(column: pa.ChunkedArray | pa.Array, rows: np.ndarray, width: int) -> np.ndarray:
    """Some sketches as rows of ``width`` bytes. Adding up the parts of a longer one gives what the set has in fewer bits."""
    parts = (np.frombuffer(sketch, np.uint64).reshape(-1, width // 8) for sketch in column.take(pa.array(rows)).to_pylist())
    return np.stack([np.bitwise_xor.reduce(part, axis=0) for part in parts])


def may_link(pairs: DataFrame, outlines: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that sizes and sketches don't rule out."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            total = integers(batch.column("a_size")) + integers(batch.column("b_size"))
            a, b = batch.column("a_sketch"), batch.column("b_sketch")
            widths = np.minimum(*(pc.binary_length(side).to_numpy() for side in (a, b)))
            near = np.zeros(len(total), bool)
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                near[rows] = _near(_folded(a, rows, width), _folded(b, rows, width), total[rows])
            yield batch.select(["a", "b"]).filter(pa.array(near))

    a, b = (outlines.select(*(F.col(c).alias(f"{side}_{c}" if c != "node" else side) for c in outlines.columns)) for side in "ab")
    return (pairs.join(a, "a").join(b, "b").where(f"100 * least(a_size, b_size) >= {PERCENT} * greatest(a_size, b_size)")
            .mapInArrow(near, "a long, b long"))


def linked(pairs: DataFrame, grams: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the threshold.

    Sets are far larger than pairs. With stored pairs Spark knows that, and takes small ones to
    the sets instead of exchanging these; then only one set of each pair travels to the other.
    """
    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for a, b in zip(batch.column("a_grams"), batch.column("b_grams")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.concatenate([a, b])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                links.append(100 * common >= PERCENT * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    a, b = (grams.select(F.col("node").alias(side), F.col("grams").alias(f"{side}_grams")) for side in "ab")
    return pairs.join(a, "a").join(b.join(pairs, "b", "left_semi"), "b").mapInArrow(exact, "a long, b long")


def typical_sets(shared: DataFrame) -> DataFrame:
    """(signature, hub): for each signature its most typical set, which shares most with others."""
    sized = shared.join(shared.groupBy("signature").count(), "signature")
    typical = sized.groupBy("node").agg(F.sum("count").alias("weight"))
    return sized.join(typical, "node").groupBy("signature").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))


def first_pairs(shared: DataFrame) -> DataFrame:
    """For each signature, its sets with the most typical one.

    In a group of near copies the text they stem from shares more signatures with the others
    than they share among themselves, so linking each copy to it joins the group with one pair
    per copy, where all pairs would grow with the square of the group.
    """
    return (shared.join(typical_sets(shared), "signature").where("node <> hub")
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())


def _labelled(shared: DataFrame, components: DataFrame) -> DataFrame:
    return shared.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def rare_pairs(shared: DataFrame, components: DataFrame) -> DataFrame:
    """All pairs of signatures that aren't common whose sets are still in different components."""
    labelled = _labelled(shared, components)
    open_ = (labelled.groupBy("signature").agg(F.count("*").alias("count"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where(f"count between 3 and {COMMON} and low < high").select("signature"))  # first_pairs has both sets of two
    own = labelled.join(open_, "signature").select("signature", F.col("node").alias("a"), "component")
    other = own.select("signature", F.col("a").alias("b"), F.col("component").alias("other"))
    return own.join(other, "signature").where("a < b and component <> other").select("a", "b").distinct()


def families(shared: DataFrame) -> DataFrame:
    """(family, node): sets that have to be compared with each other, each once in a family.

    Near copies agree in dozens of signatures and would meet in each. Signatures with the same
    typical set have mostly the same sets, so these are brought together, unless they are too many
    for one task and comparing them all takes more than going through the signatures one by one.
    """
    sized = shared.groupBy("signature").agg(F.count("*").cast("double").alias("count")).join(typical_sets(shared), "signature")
    work = sized.groupBy("hub").agg(F.sum(F.col("count") * F.col("count")).alias("work"))
    members = shared.join(sized, "signature").select("hub", "node").distinct().groupBy("hub").agg(F.count("*").cast("double").alias("members"))
    joint = work.join(members, "hub").where(f"members <= {BLOCK} or members * members <= work").select("hub", F.col("hub").alias("family"))
    family = sized.join(joint, "hub", "left").select("signature", F.coalesce("family", "signature").alias("family"))
    return shared.join(family, "signature").select("family", "node").distinct()


def second_pairs(shared: DataFrame, outlines: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of common signatures that are still in different components and may be linked.

    The sets of a family are dealt over blocks, and each two blocks meet in one task that
    compares their sketches and passes on the few pairs that these don't rule out.
    """
    labelled = _labelled(shared, components)
    open_ = (labelled.groupBy("signature").agg(F.count("*").alias("count"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where(f"count > {COMMON} and low < high").select("signature"))
    met = families(shared.join(open_, "signature"))
    sizes = met.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = (_labelled(met, components).join(sizes, "family").withColumn("own", F.expr("pmod(xxhash64(node), blocks)"))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "component")
             .join(outlines, "node"))

    def compare(table: pa.Table) -> pa.Table:
        node, component, size, own = (integers(table.column(c)) for c in ("node", "component", "size", "own"))
        column, found = table.column("sketch"), []
        sketch = _folded(column, np.arange(len(column)), pc.min(pc.binary_length(column)).as_py())
        left, right = own == table.column("i")[0].as_py(), own == table.column("j")[0].as_py()
        for k in np.flatnonzero(left):
            # within a block each two sets meet twice
            near = right & (component != component[k]) & ((own != own[k]) | (node > node[k]))
            near[near] = _near(sketch[near], sketch[k], size[near] + size[k])
            found.append(np.stack([np.full(near.sum(), node[k]), node[near]]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return dealt.groupBy("family", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def _apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose nodes are in different components."""
    labelled = pairs
    for side in "ab":
        labelled = labelled.join(components.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component")), side, "left")
    return labelled.where("coalesce(a_component, a) <> coalesce(b_component, b)").select("a", "b")


def _one_each(pairs: DataFrame) -> DataFrame:
    """For each node, its pair with the partner that has most pairs itself."""
    both = pairs.union(pairs.select("b", "a"))
    weights = both.groupBy("a").agg(F.count("*").alias("weight"))
    partner = weights.select(F.col("a").alias("b"), "weight")
    best = both.join(partner, "b").groupBy("a").agg(F.max(F.struct("weight", "b"))["b"].alias("b"))
    # the larger group of sets stays where it is: many nodes have the same partner b
    mutual = best.select(F.col("b").alias("a"), F.col("a").alias("b")).where("a > b")
    return best.join(mutual, ["a", "b"], "left_anti")


def linked_components(shared: DataFrame, outlines: DataFrame, grams_of: Callable[[DataFrame], DataFrame],
                      stored: Callable[[DataFrame, str], DataFrame], details: DataFrame | None = None) -> DataFrame:
    """(node, component) for all nodes that links join, given the signatures that they share.

    ``grams_of`` gives the elements of the sets in a table of nodes. It is asked only for
    those whose outlines, and ``details`` with longer sketches, allow a link. A group of near copies has far more pairs than it
    needs to hold together, so only the most typical set of each signature is paired with the
    others at first, and of these pairs each node tries one, twice; then all pairs of sets that
    are still apart are compared.
    """
    def spelled(pairs: DataFrame, name: str) -> DataFrame:
        return stored(grams_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()), name)

    def possible(pairs: DataFrame) -> DataFrame:
        return may_link(pairs, outlines) if details is None else may_link(may_link(pairs, outlines), details)

    pairs = stored(possible(first_pairs(shared)), "first-pairs")
    grams = spelled(pairs, "first-grams")
    links = stored(linked(stored(_one_each(pairs), "first-tries"), grams), "first-links")
    open_ = stored(_apart(pairs, node_components(links)), "first-open")
    links = links.union(stored(linked(stored(_one_each(open_), "second-tries"), grams), "second-links"))
    components = node_components(links)
    links = links.union(stored(linked(stored(_apart(open_, components), "third-tries"), grams), "third-links"))
    components = node_components(links)
    # longer sketches leave few pairs of near copies that turn out not to be linked
    common = second_pairs(shared, outlines if details is None else details, components)
    pairs = stored(possible(rare_pairs(shared, components)).union(common).distinct(), "second-pairs")
    if not pairs.isEmpty():
        grams = spelled(pairs, "second-grams")
        links = links.union(stored(linked(stored(_one_each(pairs), "fourth-tries"), grams), "fourth-links"))
        links = links.union(stored(linked(stored(_apart(pairs, node_components(links)), "fifth-tries"), grams), "fifth-links"))
    return node_components(links)


def similarity_classes(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) by links between their sets of word 5-grams.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links reach from
    the document, its own included. Equal sets are linked. A null text, an empty one or one
    without words has no elements and stays alone; an empty table gives no rows. Other
    columns are ignored.
    """
    docs, stored = docs.select("doc_id", "text"), RunTables(docs.sparkSession, "ngram-join").store
    sizes = stored(docs.mapInArrow(measure, "doc_id long, n_shingles long, node long"), "sizes")
    grams = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    shared = stored(drop_common(shared_signatures(docs, grams)), "shared")

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # in few bits all large sets look alike, and every two that share a signature would be a pair
        return (outline(data, offsets, per_element=True) for _, data, offsets in text_slices(batches, "text", SLICE_BYTES))

    def detailed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (outline(data, offsets, DETAIL_BITS, per_element=True) for _, data, offsets in text_slices(batches, "text", SLICE_BYTES))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (spell_out(data, offsets) for _, data, offsets in text_slices(batches, "text", SLICE_BYTES))

    def grams_of(nodes: DataFrame) -> DataFrame:
        examples = sizes.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
        return docs.join(examples, "doc_id", "left_semi").select("text").mapInArrow(spelled, GRAMS)

    outlines = stored(docs.select("text").mapInArrow(outlined, OUTLINES).dropDuplicates(["node"]), "outlines")
    details = stored(docs.select("text").mapInArrow(detailed, OUTLINES).dropDuplicates(["node"]), "details")
    filled = sizes.where("n_shingles > 0").join(linked_components(shared, outlines, grams_of, stored, details), "node", "left")
    filled = filled.withColumn("component", F.coalesce("component", "node"))
    least = filled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (filled.join(least, "component").select("doc_id", "n_shingles", "component_id")
            .union(sizes.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")))
