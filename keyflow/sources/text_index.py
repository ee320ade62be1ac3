"""An index that tells which files of a log can contain a text.

For every file the index keeps a Bloom filter of the short byte strings in its values. A text can
only be in files that have all of its own short strings, so a search reads those alone. The index
lies in its own folder; files that join the log are added without reading the older ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import contains_literal
from keyflow.sources.schemas import LOG_RECORDS
from keyflow.sources.tables import POSITION

GRAM = 4
#: Bits per file are 2 to this power: half a megabyte for a file of usually a hundred or more.
BITS = 22
_PART_BYTES = 4096  # what bitmap functions work on
_INDEX = "file string, part int, bits binary"


def _places(data: np.ndarray, bits: int) -> np.ndarray:
    """The bit of each byte string of length ``GRAM``."""
    grams = np.zeros(max(0, len(data) - GRAM + 1), np.uint64)
    for k in range(GRAM):
        grams = (grams << np.uint64(8)) | data[k:k + len(grams)]
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def _filters(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            files = batch.column(0).dictionary_encode()
            for code, name in enumerate(files.dictionary.to_pylist()):
                values = batch.column(1).filter(pa.compute.equal(files.indices, code)).drop_null()
                # strings over the border of two values set bits too, which only costs precision
                data = np.frombuffer("".join(values.to_pylist()).encode(), np.uint8)
                held.setdefault(name, np.zeros(1 << bits, bool))[_places(data, bits)] = True
        for name, own in held.items():
            packed = np.packbits(own, bitorder="little").tobytes()
            parts = [packed[k:k + _PART_BYTES] for k in range(0, len(packed), _PART_BYTES)]
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(parts)), pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                             names=["file", "part", "bits"])
    return run


def update(spark: SparkSession, log: str, index: str, bits: int = BITS) -> int:
    """Add the files of ``log`` that ``index`` lacks; returns their number."""
    known = {_plain(r.file) for r in _read(spark, index).where("part = 0").select("file").collect()}
    new = [f for f in spark.read.schema(LOG_RECORDS).parquet(log).inputFiles() if _plain(f) not in known]
    if new:
        values = spark.read.schema(LOG_RECORDS).parquet(*new).select("_metadata.file_path", "value")
        (values.mapInArrow(_filters(bits), _INDEX).groupBy("file", "part").agg(F.bitmap_or_agg("bits").alias("bits"))
         .write.mode("append").parquet(index))
    return len(new)


def _plain(file: str) -> str:
    """A file's address without the spellings in which Spark's ways to list files differ."""
    return unquote(file.split(":", 1)[-1].lstrip("/"))


def _read(spark: SparkSession, index: str) -> DataFrame:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(index)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(_INDEX).parquet(index) if exists else spark.createDataFrame([], _INDEX)


def files_for(spark: SparkSession, index: str, texts: list[str], bits: int = BITS) -> dict[str, list[str]]:
    """For each file of the index, those of the ``texts`` that it may contain."""
    wanted, least = [], {}
    for text in texts:
        places = np.unique(_places(np.frombuffer(text.encode(), np.uint8), bits)).astype(np.int64).tolist()
        least[text] = len(places)
        wanted += [(text, place // (8 * _PART_BYTES), place // 8 % _PART_BYTES + 1, 1 << place % 8) for place in places]
    read = _read(spark, index)
    found = {r.file: [t for t in texts if not least[t]] for r in read.where("part = 0").select("file").collect()}
    if wanted:
        asked = F.broadcast(spark.createDataFrame(wanted, "text string, part int, byte int, mask int"))  # as long as the texts
        byte = F.conv(F.hex(F.expr("substring(bits, byte, 1)")), 16, 10).cast("int")
        for r in read.join(asked, "part").where(byte.bitwiseAND(F.col("mask")) != 0).groupBy("file", "text").count().collect():
            if r["count"] == least[r.text]:
                found[r.file].append(r.text)
    return found


def search(spark: SparkSession, log: str, index: str, texts: list[str], bits: int = BITS) -> tuple[DataFrame, dict[str, int]]:
    """Every distinct record of ``log`` whose value contains one of ``texts``, once per text, and how many
    files were read and skipped. Texts match literally; files not yet indexed are added first."""
    update(spark, log, index, bits)
    texts = list(dict.fromkeys(texts))
    found = files_for(spark, index, texts, bits)
    read = [file for file, held in found.items() if held]
    records = spark.read.schema(LOG_RECORDS).parquet(*read) if read else spark.createDataFrame([], LOG_RECORDS)
    held = F.array_compact(F.array(*(F.when(contains_literal("value", text), F.lit(text)) for text in texts)))
    rows = records.withColumn("held", held).where(F.size("held") > 0).dropDuplicates(POSITION)
    return (rows.select(F.explode("held").alias("text"), "topic", "partition", "offset", "key", "ts", "value"),
            {"files_read": len(read), "files_skipped": len(found) - len(read)})
