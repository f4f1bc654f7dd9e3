"""Finds near-duplicate vectors by NN-descent: a neighbour graph that refines itself.

A first graph comes from random cuts of the space. Neighbours of a vector are then
compared with each other, since they are likely neighbours themselves, until no new
links turn up. Only neighbours that can lead to a link are kept. A list that is full of
links can't show all of them: it is enlarged to the whole component that its vectors
form, which is compared tile by tile.

A pair without other neighbours is found only if a cut leaves it together, so the number
of cuts follows from the size of the table. Made-up partners of some vectors go through
the same cuts and show how many such pairs are found, however rare real ones are; an
exact search checks vectors with known links. The search is repeated with more cuts until
both find enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagehand.llm.topk_search import usable
from stagehand.operators.components import connected_components
from stagehand.session import stored

#: Neighbours kept for each vector, and the least cosine at which they are worth following.
NEIGHBOURS = 10
GUIDE = 0.6
#: Vectors compared with each other at a time, and in one tile of a component.
BLOCK, TILE = 256, 1024
AUDITED = 500
#: Vectors in a cell of which one gets a made-up partner.
SPREAD = 16


def unit(vectors: pa.Array) -> np.ndarray:
    """The vectors of one width as rows of length one, in double precision."""
    flat = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    # Dividing by the largest part first keeps squares of extreme components finite.
    flat = flat / np.abs(flat).max(axis=1, initial=0, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def groups(parts: Iterator[pa.RecordBatch], keys: int, limit: int | None = None) -> Iterator[pa.RecordBatch]:
    """Runs of rows with equal first ``keys`` columns, also across batches; longer ones in pieces of ``limit``."""
    held = None
    for batch in parts:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        change = np.zeros(rows.num_rows - 1, bool)
        for column in rows.columns[:keys]:
            values = np.asarray(column)
            change |= values[1:] != values[:-1]
        starts = [0, *(np.flatnonzero(change) + 1)]
        for start, end in zip(starts, starts[1:], strict=False):
            for at in range(start, end, limit or end):
                yield rows.slice(at, min(end - at, limit or end))
        held = rows.slice(starts[-1])
        while limit and held.num_rows > limit:
            yield held.slice(0, limit)
            held = held.slice(limit)
    if held is not None:
        yield held


def compared(rows: DataFrame, order: list[str], threshold: float) -> DataFrame:
    """``(vec_id, near, cosine)``: neighbours found among rows ``(spot, vec_id, embedding)`` of the same spot.

    For each vector the nearest ones are kept, and as many of those that it only just
    links with, which lead from one dense group to the next.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"vec_id": pa.int64(), "near": pa.int64(), "cosine": pa.float64()})
        for group in groups(parts, 1, BLOCK):
            ids, vectors = np.asarray(group.column("vec_id")), unit(group.column("embedding"))
            cosines = vectors @ vectors.T
            cosines[ids[:, None] == ids] = -1
            keep = cosines >= min(GUIDE, threshold)
            for row in np.flatnonzero(keep.sum(axis=1) > 2 * NEIGHBOURS):
                by_cosine = np.argsort(cosines[row])
                by_cosine = by_cosine[cosines[row, by_cosine] >= min(threshold, cosines[row, by_cosine[-NEIGHBOURS]])]
                keep[row] = False
                keep[row, np.r_[by_cosine[:NEIGHBOURS], by_cosine[-NEIGHBOURS:]]] = True
            a, b = np.nonzero(keep)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(cosines[a, b])], schema=schema)

    dealt = rows.select(*order, "vec_id", "embedding").repartition(order[0]).sortWithinPartitions(*order, "vec_id")
    return dealt.mapInArrow(run, "vec_id bigint, near bigint, cosine double")


def half_spaces(count: int) -> int:
    """How many half-spaces cut ``count`` vectors into cells of about a block."""
    return max(0, math.ceil(math.log2(max(1, count / BLOCK))))


def cuts_needed(count: int, threshold: float, least_recall: float) -> int:
    """Cuts after which only half of the pairs that may be missed were never together, if all just link."""
    together = (1 - math.acos(min(1, max(0, threshold))) / math.pi) ** half_spaces(count)
    missed = max(1 - least_recall, 1 / AUDITED) / 2
    return 1 if together == 1 else math.ceil(math.log(missed) / math.log1p(-together))


def random_cuts(vectors: DataFrame, count: int, width: int, trees: int, seed: int) -> DataFrame:
    """``vectors`` once for each tree, with the ``spot`` of its label and random half-spaces, about a block for each."""
    bits = half_spaces(count)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(seed)
        planes = random.normal(size=(trees, width, bits + 1))
        for batch in parts:
            if not batch.num_rows:
                continue
            ids, labels, embeddings = batch.columns
            rows = unit(embeddings)
            for tree, plane in enumerate(planes):
                sides = rows @ plane
                code = (sides[:, :bits] > 0) @ (1 << np.arange(bits, dtype=np.int64)) + (tree << 48)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code), labels, pa.array(sides[:, bits]), ids, embeddings], ["code", "label", "place", "vec_id", "embedding"]
                )

    kind = vectors.schema["embedding"].dataType.simpleString()
    cut = vectors.select("vec_id", F.col("label").cast("bigint"), "embedding").mapInArrow(
        run, f"code bigint, label bigint, place double, vec_id bigint, embedding {kind}"
    )
    return cut.withColumn("spot", F.xxhash64("code", "label"))


def best(edges: DataFrame) -> DataFrame:
    """Each vector's nearest neighbours and weakest links among all that were found."""
    edges = edges.groupBy("vec_id", "near").agg(F.max("cosine").alias("cosine"))
    near = Window.partitionBy("vec_id").orderBy(F.desc("cosine"), "near")
    far = Window.partitionBy("vec_id").orderBy("cosine", "near")
    ranked = edges.withColumn("_near", F.row_number().over(near)).withColumn("_far", F.row_number().over(far))
    return ranked.where((F.col("_near") <= NEIGHBOURS) | (F.col("_far") <= NEIGHBOURS)).drop("_near", "_far")


def partners(vectors: DataFrame, count: int, width: int, threshold: float, seed: int) -> DataFrame:
    """``(vec_id, label, embedding)``: made-up vectors that each just link with one of ``vectors``.

    Those are drawn from different small cells, so that dense groups don't outweigh the rest.
    """
    cells = random_cuts(vectors, count * BLOCK // SPREAD, width, 1, seed).groupBy("spot")
    drawn = cells.agg(F.min_by(F.struct("vec_id", "label", "embedding"), F.xxhash64("vec_id")).alias("v"))
    sample = drawn.orderBy(F.xxhash64("spot"), "spot").limit(AUDITED).select("v.*").collect()
    random = np.random.default_rng(seed)
    ids = random.integers(-(2**63), 2**63 - 1, len(sample)).tolist()
    taken = {r["vec_id"] for r in vectors.where(F.col("vec_id").isin(ids)).select("vec_id").collect()}
    cosine = threshold + (1 - threshold) / 1000
    made = []
    for vec_id, r in zip(ids, sample, strict=True):
        own = unit(pa.array([r["embedding"]]))[0]
        aside = random.normal(size=width)
        aside -= (aside @ own) * own
        partner = own if width == 1 or cosine >= 1 else cosine * own + math.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside)
        partner = partner.astype(np.float32).astype(np.float64)
        # Close to a threshold of one, rounding can part the two.
        if vec_id not in taken and partner @ own / np.linalg.norm(partner) >= threshold + 1e-12:
            made.append((vec_id, r["label"], partner.tolist()))
    kind = vectors.schema["embedding"].dataType
    rows = vectors.sparkSession.createDataFrame(made, "vec_id bigint, label bigint, embedding array<double>")
    return rows.withColumn("embedding", F.col("embedding").cast(kind))


def descend(vectors: DataFrame, count: int, width: int, threshold: float, trees: int, seed: int) -> tuple[DataFrame, float]:
    """``(a, b)``: pairs of vectors that link, from cuts of the space and rounds of refinement.

    Also the share of made-up pairs without other neighbours that the cuts left together.
    """
    label = vectors.select("vec_id", "label")
    made = partners(vectors, count, width, threshold, seed)
    links = {r["vec_id"]: 0 for r in made.select("vec_id").collect()}
    both = vectors.select("vec_id", F.col("label").cast("bigint"), "embedding").unionByName(made)
    edges = stored(best(compared(random_cuts(both, count, width, trees, seed), ["spot", "place"], threshold)), "neighbours")
    is_made = F.col("vec_id").isin(list(links))
    for r in edges.where(is_made & (F.col("cosine") >= threshold)).groupBy("vec_id").count().collect():
        links[r["vec_id"]] = r["count"]
    alone = [n for n in links.values() if n <= 1]
    edges = edges.where(~is_made & ~F.col("near").isin(list(links)))
    linked = edges.where(F.col("cosine") >= threshold).count()
    while linked:
        # Everybody in a list, and everybody who lists the same vector, meets at that vector.
        meet = [
            edges.select(F.col("vec_id").alias("spot"), F.col("near").alias("vec_id")),
            edges.select(F.col("near").alias("spot"), "vec_id"),
            edges.select(F.col("vec_id").alias("spot"), "vec_id"),
        ]
        meeting = reduce(DataFrame.unionByName, meet).distinct().join(vectors, "vec_id")
        found = stored(best(edges.unionByName(compared(meeting, ["spot"], threshold))), "neighbours")
        before, linked, edges = linked, found.where(F.col("cosine") >= threshold).count(), found
        if linked <= 1.001 * before:
            break
    pairs = edges.where(F.col("cosine") >= threshold).select(F.col("vec_id").alias("a"), F.col("near").alias("b"))
    labelled = pairs.join(label.toDF("a", "_of_a"), "a").join(label.toDF("b", "_of_b"), "b")
    return labelled.where("_of_a = _of_b").select("a", "b"), sum(alone) / len(alone) if alone else 1.0


def links_in_components(vectors: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """``(vec_id, links)``: how many rows each vector links with in its component, copies and itself included.

    A component is cut into tiles, and each pair of tiles is compared in a task of its
    own; only counts leave it.
    """
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    members = (
        vectors.join(components.withColumnRenamed("node", "vec_id"), "vec_id")
        .join(sizes, "component")
        .withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    )
    asking = members.select("component", F.col("tile").alias("i"), F.col("other").alias("j"), F.lit(1).alias("asks"), "vec_id", "copies", "embedding")
    asked = members.select("component", F.col("other").alias("i"), F.col("tile").alias("j"), F.lit(0).alias("asks"), "vec_id", "copies", "embedding")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(parts, 3):
            asks = np.asarray(group.column("asks")) == 1
            if asks.all() or not asks.any():
                continue
            vectors, copies, ids = unit(group.column("embedding")), np.asarray(group.column("copies")), np.asarray(group.column("vec_id"))
            close = vectors[asks] @ vectors[~asks].T >= threshold
            # A vector links with its own copies, whatever rounding makes of their cosine.
            close |= ids[asks][:, None] == ids[~asks]
            yield pa.RecordBatch.from_arrays([pa.array(ids[asks]), pa.array(close @ copies[~asks])], ["vec_id", "links"])

    dealt = asking.unionByName(asked).repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "asks", "vec_id")
    return dealt.mapInArrow(run, "vec_id bigint, links bigint").groupBy("vec_id").agg(F.sum("links").alias("links"))


def audit(vectors: DataFrame, components: DataFrame, threshold: float, seed: int) -> tuple[float, list[tuple[int, int]]]:
    """How much of its true links the component of a linked vector holds, and links that lead out of components.

    The share is the mean over ``AUDITED`` vectors, which are compared with all others.
    """
    placed = vectors.join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    linked = placed.where("component IS NOT NULL").orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id")
    sample = linked.limit(AUDITED).collect()
    if not sample:
        return 1.0, []
    asked = unit(pa.array([r["embedding"] for r in sample]))
    asked_ids, asked_labels, asked_components = (np.array([r[c] for r in sample]) for c in ("vec_id", "label", "component"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            if not batch.num_rows:
                continue
            ids, labels, copies, component = (np.asarray(c) for c in batch.columns[:4])
            close = unit(batch.column("embedding")) @ asked.T >= threshold
            close &= (labels[:, None] == asked_labels) & (ids[:, None] != asked_ids)
            inside = component[:, None] == asked_components
            lost = close & ~inside
            near = pa.array(ids[lost.argmax(axis=0)], pa.int64(), mask=~lost.any(axis=0))
            counts = [pa.array(copies @ part) for part in (close & inside, lost)]
            yield pa.RecordBatch.from_arrays([pa.array(asked_ids, pa.int64()), near, *counts], ["vec_id", "near", "held", "lost"])

    everyone = placed.select("vec_id", "label", "copies", F.coalesce("component", "vec_id").alias("component"), "embedding")
    counted = everyone.mapInArrow(run, "vec_id bigint, near bigint, held bigint, lost bigint").groupBy("vec_id")
    rows = counted.agg(F.min("near").alias("near"), F.sum("held").alias("held"), F.sum("lost").alias("lost")).collect()
    shares = [r["held"] / (r["held"] + r["lost"]) for r in rows if r["held"] + r["lost"]]
    return float(np.mean(shares)) if shares else 1.0, [(r["vec_id"], r["near"]) for r in rows if r["lost"]]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, least_recall: float = 0.99, trees: int = 8) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, embedding, label)``.

    Vectors link if their labels are equal and their cosine is at least ``threshold``.
    ``component_id`` is the smallest ``vec_id`` reachable over links, and that vector is
    ``kept``. Vectors that are null, zero or empty, or hold null or non-finite
    components, and those without a label or id, link with nothing; vectors of different
    widths don't either. Rows that repeat an id are one vector, the least of them if they
    differ, and get the same result. Equal vectors are folded before the search. The search goes on until
    ``least_recall`` of the links are found; ``trees`` is the least number of cuts to begin with.
    """
    nonzero = F.exists("embedding", lambda x: x != 0)
    good = vectors.where(usable("embedding") & nonzero & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    good = good.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.label", "v.embedding")
    good = stored(good, "vectors")
    distinct = stored(
        good.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct"
    )
    widths = {r["width"]: r["count"] for r in distinct.groupBy(F.size("embedding").alias("width")).count().collect()}
    found = []
    for width, count in widths.items():
        same = distinct.where(F.size("embedding") == width)
        pairs, tried, cuts = None, 0, max(trees, cuts_needed(count, threshold, least_recall))
        while True:
            new, met = descend(same, count, width, threshold, cuts << tried, seed=tried)
            pairs = new if pairs is None else pairs.unionByName(new)
            components = stored(connected_components(pairs), "components")
            held, lost = audit(same, components, threshold, seed=tried)
            if min(met, held) >= least_recall:
                break
            if lost:
                pairs = pairs.unionByName(vectors.sparkSession.createDataFrame(lost, "a bigint, b bigint"))
            tried += 1
        links = stored(links_in_components(same, components, threshold), "links")
        found.append(components.join(links, F.col("node") == F.col("vec_id")).select("node", "component", "links"))
    named = distinct.select("label", "embedding", F.col("vec_id").alias("node"), "copies")
    if found:
        named = named.join(reduce(DataFrame.unionByName, found), "node", "left")
    else:
        named = named.withColumn("component", F.col("node")).withColumn("links", F.col("copies"))
    member = good.join(named, ["label", "embedding"]).select(
        F.col("vec_id").alias("_id"),
        (F.coalesce("links", "copies") - 1).alias("_links"),
        F.coalesce("component", "node").alias("_component"),
    )
    component = F.coalesce("_component", "vec_id")
    return vectors.select("vec_id").join(member, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id",
        F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
