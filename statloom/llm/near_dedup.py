"""Near-duplicate documents by b-bit MinHash.

Each distinct set of word shingles gets 160 minima. Five minima make a band, and two sets that share
a band are candidates. Of every minimum only two bits are kept; the packed bits of two sets, compared
by counting, estimate their similarity after correcting for the quarter of unequal minima that agree
by chance. Only candidates whose estimate is near the threshold meet as full sets, which decide.

Large groups never turn into all their pairs:

- copies with equal sets are one node from the start;
- the nodes of a band first meet only the band's hub, the node with most company over all bands.
  An original is the hub of its edited copies;
- nodes not linked to their hub then meet the rest of the band, by a signature four times as long,
  unless too few of their shingles occur anywhere else to reach the threshold with a partner of that
  size. This bound is exact.

At the threshold itself, bands miss three pairs in a million, and the estimate fewer.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.words import WordHashes, if_small, mix, shingle_hashes, short_batches, split_words
from statloom.session import ensure_checkpoint_dir

BANDS, ROWS = 32, 5
MINIMA = BANDS * ROWS
_RANDOM = np.random.default_rng(11)
#: Minima of the longer signature, for the few nodes that are left when the hubs have met their bands.
WIDE = 640
_XOR = _RANDOM.integers(0, 1 << 32, (WIDE, 1), np.uint32)
_ODD = _RANDOM.integers(0, 1 << 32, (WIDE, 1), np.uint32) | np.uint32(1)
#: Graphs of up to this number of nodes (about 60 bytes each) send their labels to every executor.
SENT_NODES = 200_000
SIGNED = "node binary, n bigint, bits array<bigint>, bands array<bigint>"


def minima(shingles: np.ndarray, number: int = MINIMA) -> np.ndarray:
    """The least value of each of the hash functions over the shingles, mixed so that its low bits are even."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(number, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 2048):
        least = np.minimum(least, ((low[None, start : start + 2048] ^ _XOR[:number]) * _ODD[:number]).min(1))
    return mix(least.astype(np.uint64) + np.arange(number, dtype=np.uint64))


def packed(least: np.ndarray) -> list[int]:
    """The two low bits of each minimum, 32 minima to a number."""
    two = (least & np.uint64(3)).reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)
    return np.bitwise_or.reduce(two, 1).view(np.int64).tolist()


def signature(shingles: np.ndarray) -> tuple[bytes, int, list[int], list[int]]:
    """A set's identity, size, packed low bits and band keys."""
    if not len(shingles):
        return b"", 0, [], []
    least = minima(shingles)
    keys = np.zeros(BANDS, np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(31) + row)
    node = np.array([mix(shingles).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles + np.uint64(1)))]).tobytes()
    return node, len(shingles), packed(least), keys.view(np.int64).tolist()


def _with_shingles(df: DataFrame, shingle: int, out: str, make) -> DataFrame:
    """Map each row's whole ``text`` through ``make(shingles)``; other columns stay."""
    short_batches(df.sparkSession)
    kept = [c for c in df.columns if c != "text"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame in batches:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start : start + 500]
                made = [make(shingle_hashes(hashes.of(split_words(t)), shingle)) for t in part["text"]]
                names = [c.split()[0] for c in out.split(", ")]
                yield pd.concat([part[kept].reset_index(drop=True), pd.DataFrame(made, columns=names)], axis=1)

    schema = ", ".join(f"`{c}` {t}" for c, t in df.dtypes if c != "text")
    return df.mapInPandas(run, f"{schema}, {out}")


def _wide(sets: DataFrame) -> DataFrame:
    """(node, bits) with the longer signature."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield pd.DataFrame({"node": frame["node"], "bits": [
                packed(minima(np.asarray(s, np.int64).view(np.uint64), WIDE)) for s in frame["shingles"]]})

    return sets.mapInPandas(run, "node binary, bits array<bigint>")


def _similar(a: str, b: str, number: int = MINIMA) -> Column:
    """Similarity estimated from packed bits: agreeing pairs of bits, less those by chance."""
    differ = None
    for i in range(number // 32):
        x = F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])
        one = F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
        differ = one if differ is None else differ + one
    return ((1 - differ / number) - 0.25) / 0.75


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets reach the threshold."""
    sa, sb = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"s{k}")) for k in "ab")
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(sa, "a").join(sb, "b").withColumn("both", both)
            .where(100 * F.col("both") >= percent * (F.size("sa") + F.size("sb") - F.col("both"))).select("a", "b"))


def connected(edges: DataFrame) -> DataFrame:
    """The component of each node of the edges (a, b), as (node, component), by least node.

    Every round takes the least label among a node's neighbours, then the label of that label, so
    even long chains take few rounds. Each round is written to the checkpoint folder.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")).checkpoint()
    # No table of a round has more rows than there are nodes, but for the edges, which then stay where they are.
    sent = F.broadcast if labels.count() <= SENT_NODES else lambda table: table
    while True:
        near = sent(both.join(sent(labels), both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        new = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"),
                                                               F.least("component", "near").alias("component"))
        up = new.select(F.col("node").alias("up"), F.col("component").alias("top"))
        new = new.join(sent(up), F.col("component") == F.col("up")).select("node", "old", F.least("component", "top").alias("component")).checkpoint()
        if new.where("old != component").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")


def _grouped(docs: DataFrame, shingle: int, percent: int, key: str, text: str) -> DataFrame:
    """(id, text_key, n, component, component_id) for every row; ``component`` is null without words."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    signed = _with_shingles(rows, shingle, SIGNED, signature).checkpoint()
    nodes = signed.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.min_by(F.struct("text_key", "n", "bits", "bands"), "text_key").alias("s")).select("node", "id", "s.*").checkpoint()

    # Members of the bands that more than one node shares; the hub of each.
    every = nodes.select("node", F.posexplode("bands").alias("at", "band"))
    shared = every.groupBy("at", "band").agg(F.count(F.lit(1)).alias("company")).where("company > 1").checkpoint()
    members = every.join(if_small(shared), ["at", "band"]).join(nodes.select("node", "n", "bits"), "node").checkpoint()
    company = members.groupBy("node").agg(F.sum("company").alias("total")).checkpoint()
    hubs = members.join(if_small(company, SENT_NODES), "node").groupBy("at", "band").agg(
        F.max(F.struct("total", "node", "bits")).alias("hub"))
    near = 0.01 * percent - 0.2
    met = members.alias("m").join(hubs.alias("h"), ["at", "band"]).where("m.node != h.hub.node").select(
        "m.node", "h.hub", F.struct("m.bits").alias("own"), "at", "band")
    tried = met.withColumn("like", _similar("own", "hub")).where(F.col("like") >= near).groupBy("node").agg(
        F.max(F.struct("hub.total", "hub.node")).alias("largest"), F.max(F.struct("like", "hub.node")).alias("closest"))
    first = tried.select(F.col("node").alias("a"), F.explode(F.array_distinct(F.array("largest.node", "closest.node"))).alias("b"))

    wanted = company.select("node").join(nodes.select("node", "text_key"), "node").checkpoint()
    texts = rows.select("text_key", "text").join(if_small(wanted.select("text_key").distinct()), "text_key").groupBy("text_key").agg(F.first("text").alias("text"))
    sets = _with_shingles(texts.join(wanted, "text_key").select("node", "text"), shingle, "shingles array<bigint>",
                          lambda s: (s.view(np.int64),)).checkpoint()
    stars = _links(first, sets, percent).checkpoint()

    # What the hubs didn't link meets the rest of its bands.
    labelled = members.join(connected(stars), "node", "left").withColumn("label", F.coalesce("component", "node"))
    open_bands = labelled.groupBy("at", "band").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.mode("label", True).alias("main")).where("low != high")
    left = labelled.join(open_bands, ["at", "band"]).select("at", "band", "node", "n", "label", "main")
    alone = (sets.join(left.select("node").distinct(), "node").select("node", F.explode("shingles").alias("shingle"))
             .groupBy("shingle").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("in")).where("in = 1")
             .groupBy("node").agg(F.count(F.lit(1)).alias("alone")))
    left = left.join(alone, "node", "left").withColumn("common", F.col("n") - F.coalesce("alone", F.lit(0))).where(
        100 * F.col("common") >= percent * F.col("n")).checkpoint()
    open_to = left.groupBy("node").agg(F.collect_set("band").alias("bands"))
    left = left.join(_wide(sets.join(open_to.select("node"), "node", "left_semi")), "node").join(open_to, "node")
    need = percent * (F.col("x.n") + F.col("y.n"))
    rest = (left.where("label != main").alias("x").join(left.alias("y"), ["at", "band"])
            .where((F.col("x.label") != F.col("y.label")) & ((F.col("y.label") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
                   & ((100 + percent) * F.least("x.common", "y.common") >= need) & (_similar("x", "y", WIDE) >= near + 0.11)
                   & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("band")))  # not again in other bands
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    groups = connected(stars.union(_links(rest, sets, percent)))

    ids = nodes.select("node", "id").join(groups, "node")
    least = ids.groupBy("component").agg(F.min("id").alias("component_id"))
    found = nodes.select("node", "id").join(groups, "node", "left").join(least, "component", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.coalesce("component_id", "id").alias("component_id"))
    return signed.join(found, "node", "left").select(
        "id", "text_key", "n", "component", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_shingles, component_id, kept) for every row of ``docs``.

    Texts are linked when ``percent`` of all shingles that occur in either occur in both. A text
    with fewer than ``shingle`` words is one shingle. Null texts and texts without words have none
    and are linked with nothing. ``component_id`` is the least key among all texts that can be reached
    over links; ``kept`` marks the rows that carry it. Null keys are the least only among themselves,
    and rows that share a key but not a text are judged apart.
    """
    groups = _grouped(docs, shingle, percent, key, text)
    return groups.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, that with the least key, with all its columns.

    Texts without words stay, except that rows alike in key and text stay once.
    """
    groups = _grouped(docs, shingle, percent, key, text)
    first = F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("first")
    rows = groups.select("id", "text_key", "component", "n").checkpoint()
    first = rows.where("n > 0").groupBy("component").agg(first).select("first.id", "first.text_key")
    same = lambda a, b: a.id.eqNullSafe(b.id) & (a.text_key == b.text_key)
    distinct = rows.where("n > 0").select("id", "text_key").distinct()
    lost = distinct.alias("a").join(first.alias("b"), same(distinct, first), "left_anti").toDF("_row_id", "_row_text").checkpoint()
    again = rows.groupBy("id", "text_key").count().where("count > 1").select("id", "text_key").toDF("_row_id", "_row_text").checkpoint()
    marked = docs.withColumn("_text_key", F.xxhash64(text))
    found = F.col(key).eqNullSafe(F.col("_row_id")) & (F.col("_text_key") == F.col("_row_text"))
    left, again = marked.join(if_small(lost), found, "left_anti"), if_small(again)
    once = left.join(again, found, "left_semi").dropDuplicates([key, "_text_key"])
    return left.join(again, found, "left_anti").unionByName(once).drop("_text_key")
