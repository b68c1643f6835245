"""Token ids of a corpus in ORC files, in order of document id.

Documents are dealt to files by ranges of their id and sorted within them, so
stripes, row indexes and Bloom filters on ``doc_id`` let a reader skip all but
the few stripes that can hold a wanted document, and many tasks can read one
file stripe by stripe.  ORC stores the id lists run-length encoded.

Columns: ``doc_id``, ``shard`` (number of the file, ascending with the ids),
``place`` (of the document in its file), ``n_tokens`` and ``ids``.  A null text
is an empty document; null ids come first; rows that repeat an id are all kept.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from portolan.llm.documents import open_table, whole_text
from portolan.llm.tokens import encoder
from portolan.session import new_work_dir

_SCHEMA = "doc_id long, shard int, place long, n_tokens long, ids array<int>"


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode each text, append ``end_id`` and store the ids at ``path``."""
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, place, shard = np.uint32(end_id).tobytes(), 0, TaskContext.get().partitionId()
        for batch in batches:
            found = [x + end for x in encoder(tokenizer).encode(batch["text"].to_pylist())]
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            ids = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                           pa.array(np.frombuffer(b"".join(found), np.int32)))
            places = np.arange(place, place := place + len(found))
            yield pa.record_batch({"doc_id": batch["doc_id"], "shard": np.full(len(found), shard, np.int32),
                                   "place": places, "n_tokens": sizes, "ids": ids})

    # The hash spreads the rows of a much repeated id over several files.
    rows = documents.select(F.col("doc_id").cast("long"), whole_text().alias("text")).withColumn("mix", F.xxhash64("text"))
    (rows.repartitionByRange(shards, "doc_id", "mix").sortWithinPartitions("doc_id", "mix").drop("mix")
     .mapInArrow(encode, _SCHEMA)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01)
     .option("orc.row.index.stride", 10_000).option("compression", "zstd").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents; a filter on ``doc_id`` reaches the stripes' indexes and Bloom filters."""
    return spark.read.schema(_SCHEMA).orc(path)


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Checksum of each list of ids as little-endian unsigned 32-bit integers."""
    data, bounds = memoryview(np.asarray(ids.values, np.int32)).cast("B"), np.asarray(ids.offsets) * 4
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.int64())


def token_offsets(stored: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, from the stored ids.

    Running sums are taken within each file; only one total a file is summed over all.
    """
    totals = stored.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    read = stored.select("doc_id", "shard", "place", F.size("ids").cast("long").alias("n_tokens"), ids_crc32("ids").alias("ids_crc32"))
    within = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("place")) - F.col("n_tokens")
    return (read.withColumn("within", within).join(before, "shard")
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def token_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the corpus into a new token store and report where each document lies in it."""
    path = new_work_dir(spark, "tokens")
    write_tokens(open_table(spark, folder), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_offsets(read_tokens(spark, path))
