"""Shards for documents, drawn from a weighted tree of regions, racks and shards.

At each level every child draws a number from the document's key and the
child's name, scaled by the child's weight, and the lowest draw wins. A draw
depends on nothing else, so a change of weight moves documents only into or
out of the subtree whose weight changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from orderdesk.llm.common import running_total


@dataclass(frozen=True)
class ShardTree:
    """Regions of racks of shard weights; shards are numbered in this order."""

    regions: tuple[tuple[tuple[float, ...], ...], ...]

    @staticmethod
    def even(regions: int, racks: int, shards: int) -> ShardTree:
        """A tree of equal shards."""
        return ShardTree((((1.0,) * shards,) * racks,) * regions)

    def grown(self, weight: float = 1.0) -> ShardTree:
        """One more shard, as a region of its own: documents move into it and nowhere else."""
        return ShardTree((*self.regions, ((weight,),)))

    def place(self, key: Column) -> Column:
        """The shard of a key: three weighted draws, from region to rack to shard."""
        number = 0
        regions = []
        for r, racks in enumerate(self.regions):
            below = []
            for k, weights in enumerate(racks):
                leaves = []
                for weight in weights:
                    leaves.append(_node(f"shard {number}", weight, shard=F.lit(number)))
                    number += 1
                below.append(_node(f"rack {r}.{k}", sum(weights), below=F.array(*leaves)))
            regions.append(_node(f"region {r}", sum(map(sum, racks)), below=F.array(*below)))
        rack = _draw(key, _draw(key, F.array(*regions))["below"])
        return _draw(key, rack["below"])["shard"]


def _node(name: str, weight: float, **rest: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"),
                    *(column.alias(field) for field, column in rest.items()))


def _draw(key: Column, children: Column) -> Column:
    """The child with the lowest exponential draw; a child wins in proportion to its weight."""
    def drawn(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(child["name"], key), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child.alias("child"))
    return F.array_min(F.transform(F.filter(children, lambda child: child["weight"] > 0), drawn))["child"]


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    ``size`` is the text's UTF-8 bytes (a null text has none) plus 1, and
    ``slot`` numbers a shard's documents from 0 without gaps. Repeated rows
    share a shard and take a slot each. No text is shuffled.
    """
    placed = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                         F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         tree.place(F.col("doc_id")).alias("shard"))
    return running_total(placed, "shard", F.lit(1), ["doc_id", "text_crc32", "size"], "slot")


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write all columns of the documents to a new folder with one subfolder for each shard."""
    docs.withColumn("shard", tree.place(F.col("doc_id"))).write.partitionBy("shard").parquet(path)
