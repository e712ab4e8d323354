"""Size-bounded shards by extendible hashing.

A shard is a prefix of the bits of a document's hash. All documents start in one bucket, and only
buckets above the byte limit are split, on one more bit each, until every shard fits. A directory of
hash prefixes leads to the shards. Adding documents later splits the shards they overfill and leaves
the others as they are.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.storage import written

SHARD_BYTES = 64 << 20
HASH_BITS = 64
STEP = 3


def document_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def prefix(depth: int) -> Column:
    """The first ``depth`` bits of column ``hash`` as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin("hash"), HASH_BITS, "0"), 1, depth)


def directory(sizes: DataFrame, shallow: int, deep: int, limit: int) -> DataFrame:
    """``slot, shard, shard_bytes``: the shard of each hash prefix of ``deep`` bits, if one fits.

    A bucket is split only if it exceeds ``limit``, so the shard of a slot is the shortest of its
    prefixes, from ``shallow`` bits on, whose bucket fits. Slots are few: as many as ``deep`` bits tell
    apart, whatever the number of documents.
    """
    slots = sizes.groupBy(prefix(deep).alias("slot")).agg(F.sum("n_bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
    slots = written(slots, "slots")
    prefixes = slots.withColumn("bits", F.explode(F.sequence(F.lit(shallow), F.lit(deep)))).withColumn("shard", F.substring("slot", F.lit(1), F.col("bits")))
    buckets = prefixes.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), (F.min("low") == F.max("high")).alias("alone"))
    fitting = buckets.where((F.col("shard_bytes") <= limit) | F.col("alone")).drop("alone")
    found = prefixes.select("slot", "bits", "shard").join(fitting, "shard").groupBy("slot").agg(F.min_by(F.struct("shard", "shard_bytes"), "bits").alias("own"))
    return written(found.select("slot", "own.*"), "directory")


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, n_bytes, hash, shard, shard_bytes`` for every row of ``docs(doc_id, text)``.

    Sizes are of the UTF-8 text; a null text has none. Only a shard that holds nothing but one
    document (with its repeated rows, which stay together) can exceed ``limit``. The empty
    string names the shard of all documents if they fit into one.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    left = written(docs.select("doc_id", size, document_hash().alias("hash")), "sizes")
    total = left.agg(F.sum("n_bytes")).first()[0] or 0
    # Deep enough for nearly all shards; what is still too large goes on from there.
    shallow, deep = 0, min(HASH_BITS, math.ceil(math.log2(max(1, total / limit))) + STEP)
    assigned = []
    while True:
        placed = left.withColumn("slot", prefix(deep)).join(directory(left, shallow, deep, limit), "slot", "left")
        assigned.append(placed.where("shard is not null").select("doc_id", "n_bytes", "hash", "shard", "shard_bytes"))
        left = written(placed.where("shard is null").select("doc_id", "n_bytes", "hash"), "sizes")
        if left.isEmpty():
            return reduce(DataFrame.union, assigned)
        shallow, deep = deep + 1, min(HASH_BITS, deep + STEP)


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write every row of ``docs`` to a new table at ``path`` with one folder per shard, and
    return the shards: ``shard, shard_bytes``. The folder of a single shard is ``shard=all``."""
    shards = assign_shards(docs, limit).select("hash", F.when(F.col("shard") == "", "all").otherwise(F.col("shard")).alias("shard"), "shard_bytes").dropDuplicates(["hash"])
    shards = written(shards, "shards")
    placed = docs.drop("shard", "hash").withColumn("hash", document_hash()).join(shards.select("hash", "shard"), "hash").drop("hash")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
    return shards.select("shard", "shard_bytes").distinct()
