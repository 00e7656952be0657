"""A manifest of hash trees over a table, with a proof for every row."""

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashscope.llm.common import field
from crashscope.operators import kept, numbered

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT**BLOCK_LEVELS
NODE = "tree string, place long, size long, digest string"


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: every value with its length in bytes before it, a null as ``-``."""
    texts = [value.cast("string") for value in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def sweep(digests: list[str], height: int) -> dict[tuple[int, int], str]:
    """Digests of all nodes over a run of nodes, by (level, place), up to ``height`` levels above it.

    Nodes are visited in the order of their labels. Each takes its children's digests from a priority
    queue, where they wait under its label, and sends its own on to its parent.
    """
    queue = [(0, place, 0, digest) for place, digest in enumerate(digests)]
    nodes = {}
    while queue:
        level, place = label = queue[0][:2]
        received = []
        while queue and queue[0][:2] == label:
            received.append(heappop(queue)[3])
        nodes[label] = digest_of("".join(received)) if level else received[0]
        if level < height:
            heappush(queue, (level + 1, place // FANOUT, place, nodes[label]))
    return nodes


def proofs(nodes: dict[tuple[int, int], str], above: str) -> Iterator[str]:
    """The proofs of the lowest nodes, last one first, by the reversed sweep.

    A proof has one step ``before|after/`` for each level, with the digests of the siblings on both
    sides. Every node adds its own step to what its parent hands down; ``above`` is the top node's proof.
    """
    paths = {}
    for level, place in reversed(nodes):
        path, first = above, place - place % FANOUT
        if (level + 1, place // FANOUT) in nodes:
            before = "".join(nodes[level, p] for p in range(first, place))
            after = "".join(nodes.get((level, p), "") for p in range(place + 1, first + FANOUT))
            path = f"{before}|{after}/{paths[level + 1, place // FANOUT]}"
        if level:
            paths[level, place] = path
        else:
            yield path


def fold(digest: str, proof: str) -> str:
    """The root that a leaf's digest leads to by its proof."""
    for step in proof.split("/")[:-1]:
        before, after = step.split("|")
        digest = digest_of(before + digest + after)
    return digest


def _swept(rows: pd.DataFrame) -> dict[tuple[int, int], str]:
    """All nodes over one block, which climbs until the tree has one node or by the levels of a block."""
    height, size = 0, rows["size"].iloc[0]
    while size > 1 and height < BLOCK_LEVELS:
        height, size = height + 1, -(-size // FANOUT)
    return sweep(rows["digest"].tolist(), height)


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, of these tops' blocks and so on, up to one node a tree."""

    def top(key, rows):
        nodes = _swept(rows.sort_values("place"))
        return pd.DataFrame({"tree": key[0], "place": key[1], "size": -(-rows["size"].iloc[:1] // BLOCK), "digest": nodes[max(nodes)]})

    bands = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        blocks = bands[-1].select("tree", "place", "size", "digest").groupBy("tree", _block())
        bands.append(kept(blocks.applyInPandas(top, NODE), "nodes"))
        largest = -(-largest // BLOCK)
    return bands


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def _descend(bands: list[DataFrame], above: DataFrame, finish, schema: str) -> DataFrame:
    """Hand the proofs of the trees' tops, ``(tree, place, proof)``, down to the lowest nodes.

    ``finish`` makes the result of each block from its rows and their proofs.
    """

    def spread(work):
        def block(rows, top):
            rows = rows.sort_values("place", ascending=False)
            return work(rows, proofs(_swept(rows[::-1]), top["proof"].iloc[0]))
        return block

    def passed_on(rows, paths):
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "proof": list(paths)})

    for i, band in reversed(list(enumerate(bands[:-1] or bands))):
        work, result = (passed_on, "tree string, place long, proof string") if i else (finish, schema)
        above = band.groupBy("tree", _block()).cogroup(above.groupBy("tree", "place")).applyInPandas(spread(work), result)
    return above


def merkle_manifest(docs: DataFrame, columns: list[str], observed: dict[str, Column] | None = None,
                    id_column: str = "doc_id", tree_column: str = "lang") -> DataFrame:
    """``(id_column, leaf, subroot, root, proof_sha256, folded_root, verified)`` for every row of ``docs``.

    A leaf is the digest of a row's ``columns``. The rows of each value of ``tree_column``, in the order
    of their ids, form a tree whose nodes are digests of up to eight nodes below; the trees' roots, in
    the order of the values, form one more. ``observed`` gives columns as they were found later: each
    row's observed leaf is folded with its proof, and the row is ``verified`` if that leads to the root.

    Digests climb in blocks of 4,096 nodes. Within a block they wait in a priority queue; between blocks
    they wait in stored tables, so no task holds more than a block, however large a tree is. A second
    pass goes from the root down and hands each block the proof of its top.

    Nulls have a digest of their own, and null tree values form a tree, which comes first. Null ids come
    first in their tree. Rows that share an id are ordered by their leaves, and equal rows are leaves
    each. A tree of one row has that leaf as its root. An empty table gives an empty result.
    """
    observed = observed or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_column).cast("string")), F.lit(""))
    leaves = kept(docs.select(
        tree.alias("tree"), F.col(id_column).alias("id"), row_digest([F.col(c) for c in columns]).alias("digest"),
        row_digest([observed.get(c, F.col(c)) for c in columns]).alias("observed"), F.monotonically_increasing_id().alias("tie")), "leaves")
    trees = _climb(numbered(leaves, "tree", ["id", "digest", "tie"]))
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    crown = _climb(kept(numbered(tops, "tree", ["name"]), "tops"))
    top = crown[-1].first()
    root = top["digest"] if top else None

    def name_proofs(rows, paths):
        return pd.DataFrame({"tree": rows["name"], "place": 0, "proof": list(paths)})

    def results(rows, paths):
        found = [(digest_of(path.replace("|", "").replace("/", "")), fold(seen, path)) for seen, path in zip(rows["observed"], paths)]
        proof, folded = zip(*found)
        return pd.DataFrame({"id": rows["id"], "tree": rows["tree"], "leaf": rows["digest"], "proof_sha256": proof, "folded_root": folded})

    start = crown[-1].select("tree", F.lit(0).cast("long").alias("place"), F.lit("").alias("proof"))
    above = kept(_descend(crown, start, name_proofs, "tree string, place long, proof string"), "proofs")
    found = _descend(trees, above, results, f"{field(docs, id_column, 'id')}, tree string, leaf string, proof_sha256 string, folded_root string")
    return found.join(crown[0].select(F.col("name").alias("tree"), F.col("digest").alias("subroot")), "tree").select(
        F.col("id").alias(id_column), "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"))
