"""Near duplicates: an exact Jaccard join of word-shingle sets, heavy and light.

Shingles are ranked from rare to common.  Two sets as similar as asked share
several of their rarest shingles, so only those are indexed:

* a light (small) set is entered under every pair of its rarest shingles;
* a heavy (large) set, for which there would be too many pairs, is entered
  under single ones, and these inverted lists are scanned.

The smaller set of a linked pair shares more of its shingles than the larger
one must.  It can therefore be found under fewer of them, and entries tell
whether they may serve the smaller set.  Passages that many documents share are
common, so a text that is mostly its own never gets as far as entering them as
the smaller one.

Every set is compared with the most typical set it meets first.  Only the pairs
that could still join two components follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from socialspark.llm.common import (
    batch,
    filter_slots,
    in_filter,
    key_filter,
    mix,
    text_rows,
    word_hashes,
)
from socialspark.session import cut_lineage

WORDS = 5
PERCENT = 75
SKETCH_BITS = 21
FLUSH_ENTRIES = 500_000
TEXTS_AT_ONCE = 256  # hashes take several times the room of their texts
DOCS_PER_OWNER = 1000
BLOCK_MEMBERS = 2048
DEALT_MEMBERS = 8192
STAR_MEMBERS = 512
PAIR_COST = 3  # of trying a candidate, in index entries

_WEIGHTS = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_SLICE = 1 << 15

_SETS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("sig", pa.int64())])
_ENTRIES = pa.schema([("owner", pa.int64()), ("keys", pa.binary()), ("sigs", pa.binary()), ("sizes", pa.binary()),
                      ("typical", pa.binary())])
_FULL = pa.schema([("sig", pa.int64()), ("shingles", pa.binary())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles."""
    for lo in range(0, len(texts), TEXTS_AT_ONCE):
        yield from _shingle_sets(texts.slice(lo, TEXTS_AT_ONCE))


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    words, offsets = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for i, weight in enumerate(_WEIGHTS):
        runs += words[i:i + len(runs)] * weight
    runs = mix(runs)
    for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if hi - lo >= WORDS:
            yield np.unique(runs[lo:hi - WORDS + 1])
        elif hi > lo:  # the whole sequence is the only shingle
            yield mix((words[lo:hi] * _WEIGHTS[:hi - lo]).sum(dtype=np.uint64, keepdims=True) + np.uint64(hi - lo))
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> int:
    """One number for a set; equal sets, and only they, have equal ones."""
    return int(mix(mix(shingles ^ _WEIGHTS[0]).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def required(n, percent: int):
    """How many shingles a set of ``n`` shares at least with any linked set."""
    return -(-n * percent // 100)


def required_by_smaller(n, percent: int):
    """How many shingles a set of ``n`` shares at least with any linked set that is not smaller."""
    return -(-2 * n * percent // (100 + percent))


def light_limit(sizes: np.ndarray, partners: float, percent: int) -> int:
    """The largest size that is cheaper to enter by pairs of shingles than by single ones."""
    single = sizes - required(sizes, percent) + 1
    cheaper = single * (single + 1) / 2 <= single * (1 + PAIR_COST * partners)
    return int(sizes[cheaper].max(initial=0))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sets of a task hold shingles of each sketch slot, in slices."""
    counts = np.zeros(1 << SKETCH_BITS, np.int64)
    for b in batches:
        for found in shingle_sets(b["text"]):
            np.add.at(counts, (found & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.int64), 1)
    if counts.any():
        parts = counts.astype(np.uint32 if counts.max() > 65535 else np.uint16).reshape(-1, _SLICE)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(len(parts)), pa.int64()),
                                          "counts": pa.array([p.tobytes() for p in parts], pa.binary())})


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, np.uint16 if len(c) == 2 * _SLICE else np.uint32).astype(np.int64)
                for c in rows["counts"])
    return pd.DataFrame({"slice": rows["slice"].iloc[:1], "counts": [total.astype(np.float32).tobytes()]})


def _enter(frequencies, light: int, percent: int, bits: int):
    """Index entries of every distinct set of a task, sorted by owner of the key."""
    first_heavy = required(light + 1, percent)  # smaller sets link to light ones only

    def flush(held: dict) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate([k for k, _, _ in held.values()])
        lengths = [len(k) for k, _, _ in held.values()]
        sigs = np.repeat(np.fromiter(held, np.int64, len(held)), lengths)
        sizes = np.concatenate([n for _, n, _ in held.values()])  # doubled, plus 1 if the set may be the smaller one
        typical = np.repeat(np.array([t for _, _, t in held.values()], np.uint8), lengths)
        order = np.argsort(keys)
        owners = (keys[order] >> np.uint64(64 - bits)).astype(np.int64)
        edges = np.searchsorted(owners, np.arange((1 << bits) + 1))
        inner = (keys >> np.uint64(32 - bits)).astype(np.uint32)  # an owner tells the other bits apart
        rows = [(o, *(x[order[lo:hi]].tobytes() for x in (inner, sigs, sizes, typical)))
                for o, (lo, hi) in enumerate(zip(edges, edges[1:])) if hi > lo]
        yield batch(_ENTRIES, *zip(*rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, held, count = frequencies.value, {}, 0
        for b in batches:
            for found in shingle_sets(b["text"]):
                n = len(found)
                if n * 100 // percent == n == required(n, percent) or (sig := signature(found)) in held:
                    continue  # the smallest sets are linked with equal ones only
                often = common[(found & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.int64)]
                rare = found[np.argsort(often, kind="stable")[:n - required(n, percent) + 2]]
                fewer = n - required_by_smaller(n, percent) + 2
                keys, smaller = [], []
                if n <= light:
                    i, j = np.triu_indices(len(rare), 1)
                    keys.append(mix(rare[i] + rare[j] * _WEIGHTS[1]))
                    smaller.append(j < fewer)
                if n >= first_heavy or n * percent <= 100:  # so small a set may share a single shingle
                    single = rare[:n - required(n, percent) + 1]
                    keys.append(single)
                    smaller.append(np.arange(len(single)) < fewer - 1)
                sizes = np.uint32(2 * n) + np.concatenate(smaller).astype(np.uint32)
                held[sig] = np.concatenate(keys), sizes, min(255, int(8 * np.log2(often + 1).mean()))
                count += len(held[sig][0])
            if count > FLUSH_ENTRIES:
                yield from flush(held)
                held, count = {}, 0
        if held:
            yield from flush(held)
    return run


def _scan(percent: int):
    """Candidates of one owner: each list's members with its most typical one, and the lists themselves."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        keys, sigs, sizes, typical = (
            np.concatenate([np.frombuffer(x, kind) for x in rows[name]])
            for name, kind in (("keys", np.uint32), ("sigs", np.int64), ("sizes", np.uint32), ("typical", np.uint8)))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        same = keys[1:] == keys[:-1]
        several = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        if not several.any():
            return pd.DataFrame(columns=["a", "b", "n", "list"], dtype="int64")
        order, keys = order[several], keys[several]
        order = order[np.lexsort((sigs[order], 255 - typical[order], keys))]  # keys stay in place
        sigs, sizes = sigs[order], sizes[order].astype(np.int64)
        again = np.concatenate([[False], (sigs[1:] == sigs[:-1]) & (keys[1:] == keys[:-1])])
        keys, sigs, marked = keys[~again], sigs[~again], sizes[~again]
        sizes, smaller = marked >> 1, (marked & 1).astype(bool)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        lengths = np.diff(np.append(starts, len(keys)))
        head = np.repeat(starts, lengths)
        tried = np.minimum(sizes, sizes[head]) * 100 >= np.maximum(sizes, sizes[head]) * percent
        tried &= (smaller & (sizes <= sizes[head])) | (smaller[head] & (sizes >= sizes[head]))
        tried &= head != np.arange(len(keys))
        pairs = (pd.DataFrame({"a": sigs[head[tried]], "b": sigs[tried]}).value_counts(sort=False)
                 .rename("n").reset_index().assign(list=0))
        # Lists with the same members count once, under a name made of them.
        names = np.add.reduceat(mix(sigs.view(np.uint64) * np.uint64(2) + smaller), starts)
        _, first = np.unique(names, return_index=True)
        kept = np.zeros(len(starts), bool)
        kept[first] = True
        kept = np.repeat(kept & (lengths > 2) & np.logical_or.reduceat(smaller, starts), lengths)
        lists = pd.DataFrame({"a": sigs[kept], "b": 0, "n": marked[kept],
                              "list": np.repeat(names, lengths)[kept].view(np.int64)})
        return pd.concat([pairs, lists[lists["list"] != 0]])
    return run


def _wanted_sets(wanted, form: Callable[[np.ndarray], bytes]):
    """The sets that candidates name, each in the given form and once per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for texts in (b["text"].slice(lo, TEXTS_AT_ONCE) for b in batches for lo in range(0, b.num_rows, TEXTS_AT_ONCE)):
            sets = list(shingle_sets(texts))
            sigs = np.array([signature(s) for s in sets], np.int64)
            hits = [i for i in np.flatnonzero(in_filter(wanted.value, sigs)) if sigs[i] not in seen]
            hits = list({int(sigs[i]): i for i in hits}.values())
            seen.update(sigs[hits].tolist())
            if hits:
                yield batch(_FULL, sigs[hits], [form(sets[i]) for i in hits])
    return run


def _outline(shingles: np.ndarray) -> bytes:
    """How many of a set's shingles fall into each of 256 bins."""
    bins = np.bincount(shingles.view(np.uint8)[::8], minlength=256)
    return np.minimum(bins, 255).astype(np.uint8).tobytes()


def _short(shingles: np.ndarray) -> bytes:
    """A set in a quarter of its room; sets share at least as many of these numbers as shingles."""
    return shingles.astype(np.uint16).tobytes()


def _linked(percent: int, kind: type):
    """Compare the sets of each star with its centre, which comes first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, x = None, None
        for rows in batches:
            links = []
            for a, b, y in zip(rows["a"].to_pylist(), rows["sig"].to_pylist(), rows["shingles"]):
                y = np.frombuffer(y.as_buffer(), kind)
                if a == b:
                    centre, x = a, y.copy()
                elif a == centre:
                    both = np.concatenate([x, y])
                    both.sort(kind="stable")
                    shared = int((both[1:] == both[:-1]).sum())
                    if 100 * shared >= percent * (len(both) - shared):
                        links.append((a, b))
            if links:
                yield batch(_LINKS, *zip(*links))
    return run


def _across(percent: int):
    """Pairs of one list in different components whose outlines allow a link.

    Sets differ in at least as many shingles as their outlines do.  A group of
    rows holds many short lists, or two blocks of a long one.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["list", "i", "j"])
        node, root, n, part, lists, i, j = (rows[c].to_numpy() for c in ("node", "root", "n", "part", "list", "i", "j"))
        n, smaller = n >> 1, n & 1
        outlines = np.frombuffer(b"".join(rows["outline"]), np.uint8).reshape(-1, 256)
        new = (lists[1:] != lists[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])
        edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(rows)]])
        ends = np.repeat(edges[1:], np.diff(edges))
        starts = np.repeat(edges[:-1], np.diff(edges))
        a, b = [node[:0]], [node[:0]]
        for at in np.flatnonzero(smaller):
            here = slice(starts[at], ends[at])
            near = (root[here] != root[at]) & (n[here] >= n[at]) & (n[at] * 100 >= n[here] * percent)
            if i[at] != j[at]:
                near &= part[here] != part[at]
            near = np.flatnonzero(near) + starts[at]
            if len(near):
                apart = np.abs(outlines[near].astype(np.int16) - outlines[at]).sum(1)
                near = near[apart * (100 + percent) <= (n[near] + n[at]) * (100 - percent)]
                a.append(np.full(len(near), node[at]))
                b.append(node[near])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()
    return run


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of ``edges`` (``a``, ``b``); connected nodes share a root.

    Each round points every node at its smallest neighbour and contracts the
    edges.  Nodes are hashes, so their order is random and every round leaves
    only a part of them.  The roots are found by following the rounds.
    """
    rounds = []
    while True:
        both = edges.where("a <> b").select("a", "b").union(edges.where("a <> b").select("b", "a")).toDF("a", "b")
        step = cut_lineage(both.groupBy(F.col("a").alias("node"))
                           .agg(F.least(F.min("b"), F.col("a")).alias("root")))
        if step.isEmpty():
            break
        rounds.append(step)
        edges = cut_lineage(edges.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b")
                            .select(F.col("x").alias("a"), F.col("y").alias("b")).where("a <> b").distinct())
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds[0]
    for step in rounds[1:]:
        found = (found.join(step.toDF("root", "next"), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    return cut_lineage(found)


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Link the rows of ``docs`` whose sets of five-word shingles have a Jaccard similarity of ``percent``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that can be reached by links.  Words are split at ASCII white space, A-Z
    taken as a-z.  A text with fewer than five words is one shingle.  Null and
    empty texts have none and are linked with nothing.  Repeated rows are
    copies of each other.  Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    texts = text_rows(docs)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [(len(s), signature(s) if len(s) else None) for s in shingle_sets(b["text"])]
            yield batch(_SETS, b["doc_id"], [n for n, _ in found], [sig for _, sig in found])

    sets = cut_lineage(texts.mapInArrow(measure, "doc_id long, n long, sig long"))
    slices = (texts.mapInArrow(_frequencies, "slice long, counts binary")
              .groupBy("slice").applyInPandas(_add_up, "slice long, counts binary").orderBy("slice").collect())
    counts = np.frombuffer(b"".join(r.counts for r in slices), np.float32)
    frequencies = context.broadcast(counts if len(counts) else np.zeros(1 << SKETCH_BITS, np.float32))
    # Sets a shingle meets besides chance: how much busier than usual a slot is.
    partners = float(counts.std() / max(1.0, np.sqrt(counts.mean()))) if len(counts) else 0.0
    light = light_limit(np.arange(3, 200), min(partners, 4.0), percent)
    bits = max(6, min(20, int(-(-sets.count() // DOCS_PER_OWNER)).bit_length()))

    entries = texts.mapInArrow(_enter(frequencies, light, percent, bits),
                               "owner long, keys binary, sigs binary, sizes binary, typical binary")
    found = cut_lineage(entries.groupBy("owner").applyInPandas(_scan(percent), "a long, b long, n long, list long"))

    def wanted_sets(sigs: DataFrame, form: Callable[[np.ndarray], bytes]) -> DataFrame:
        slots = sigs.mapInPandas(
            lambda frames: (pd.DataFrame({"slot": filter_slots(f["sig"].to_numpy())}) for f in frames), "slot long")
        return texts.mapInArrow(_wanted_sets(key_filter(slots), form), "sig long, shingles binary").dropDuplicates(["sig"])

    def verified(pairs: DataFrame) -> DataFrame:
        """Those of the pairs that are linked.  Whole sets are only moved for pairs that look linked without."""
        return compared(compared(pairs, _short, np.uint16), np.ndarray.tobytes, np.uint64)

    def compared(pairs: DataFrame, form: Callable[[np.ndarray], bytes], kind: type) -> DataFrame:
        """Those of the pairs that are linked by their sets in the given form.

        Pairs form stars around their busier ends.  A set goes once to each
        star, and the centre once to each part of a large one.
        """
        ends = pairs.select(F.explode(F.array("a", "b")).alias("sig")).groupBy("sig").count()
        stars = cut_lineage(
            pairs.join(ends.toDF("a", "x"), "a").join(ends.toDF("b", "y"), "b")
            .withColumn("swap", F.struct("y", "b") > F.struct("x", "a"))
            .select(F.when(F.col("swap"), F.col("b")).otherwise(F.col("a")).alias("a"),
                    F.when(F.col("swap"), F.col("a")).otherwise(F.col("b")).alias("sig"),
                    F.greatest("x", "y").alias("size"))
            .select("a", "sig", F.pmod(F.xxhash64("sig"), F.ceil(F.col("size") / STAR_MEMBERS)).alias("part")))
        places = stars.union(stars.select("a", F.col("a").alias("sig"), "part").distinct())
        return cut_lineage(wanted_sets(places.select("sig"), form).join(places, "sig")
                           .repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("sig"))
                           .select("a", "sig", "shingles").mapInArrow(_linked(percent, kind), "a long, b long"))

    def apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
        """The pairs whose ends are in different components."""
        return (pairs.join(roots.toDF("a", "x"), "a", "left").join(roots.toDF("b", "y"), "b", "left")
                .where(F.coalesce("x", "a") != F.coalesce("y", "b")).select("a", "b"))

    tried = cut_lineage(found.where("list = 0").groupBy("a", "b").agg(F.sum("n").alias("lists")))
    links = verified(tried.groupBy("b").agg(F.max_by("a", F.struct("lists", "a")).alias("a")).select("a", "b"))
    roots = components(links)

    members = (found.where("list <> 0").select("list", "n", F.col("a").alias("node")).distinct()
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    split = (members.groupBy("list").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                         F.min("node").alias("first"), F.count("*").alias("size"),
                                         F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"))
             .where("low <> high"))
    # Lists with much the same members mostly have the same first one.  Together they name a pair once.
    before = F.sum("size").over(W.partitionBy("first").orderBy("size", "list"))
    split = split.withColumn("turn", F.floor(before / DEALT_MEMBERS)).select("list", "blocks", "first", "turn")
    members = cut_lineage(members.join(split, "list"))
    # A long list is compared block by block, each pair of blocks in a group of its own.
    blocks = (members.join(wanted_sets(members.select(F.col("node").alias("sig")), _outline).toDF("node", "outline"), "node")
              .withColumn("part", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")))
    deals = 1 + members.count() // DEALT_MEMBERS
    deal = (F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("first", "turn"), F.lit(deals)))
            .otherwise(F.xxhash64("list", "i", "j")))
    across = (blocks.select(deal.alias("deal"), "list", "i", "j", "part", "node", "root", "n", "outline")
              .groupBy("deal").applyInPandas(_across(percent), "a long, b long"))
    rest = cut_lineage(apart(tried.select("a", "b"), roots).union(across)
                       .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if not rest.isEmpty():
        roots = components(links.union(verified(rest)))
    groups = sets.join(roots.toDF("sig", "root"), "sig", "left").withColumn("root", F.coalesce("root", "sig"))
    smallest = groups.where("sig IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("first"))
    return (groups.join(smallest, "root", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id")))
