"""SequenceFile capture records → the typed ``records`` table.

A capture sensor writes SequenceFiles of ``IntWritable`` keys (record number
in the file) and ``BytesWritable`` values.  Each value is a 16-byte
little-endian record header (seconds, fraction, captured length, original
length) followed by the captured frame.  The file does not say whether the
fraction is in micro- or nanoseconds, so the unit comes from the sensor
registry.

The records table has one row per distinct ``(capture_id, record_pos)``:
``capture_id`` is the file path and ``record_pos`` the record's key, so the
arrival order inside a file is kept for reassembly and late-arrival checks.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.functions.binary import hex_uint_le
from wirelake.session import bounded_broadcast

#: Declared schema of raw SequenceFile records as loaded into a table.
RAW_RECORD_SCHEMA = "sensor string, file_path string, key int, value binary"

#: Sensor registry columns the record reader needs.
SENSOR_COLUMNS = ["sensor", "link_type", "ts_unit"]

#: Largest sensor registry that is shipped to every task as a broadcast.
MAX_BROADCAST_SENSORS = 100_000

RECORD_COLUMNS = ["capture_id", "record_pos", "sensor", "link_type", "ts_sec", "ts_ns", "cap_len", "orig_len", "frame"]


def load_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of raw records with the declared schema."""
    return spark.read.schema(RAW_RECORD_SCHEMA).parquet(path)


def _split_files(rdd) -> list[str]:
    """The file that each partition of a SequenceFile scan reads from."""
    partitions = rdd._jrdd.partitions()
    return [partitions.get(i).inputSplit().value().getPath().toString() for i in range(partitions.size())]


def load_sequence_files(spark: SparkSession, paths: str) -> DataFrame:
    """``path, key, value`` of every record of many SequenceFiles.

    ``paths`` may hold patterns and commas.  Hadoop splits the files at their
    sync marks, so big ones are read in parallel; each partition reads from one
    file, whose path its records get.
    """
    rdd = spark.sparkContext.sequenceFile(paths, "org.apache.hadoop.io.IntWritable", "org.apache.hadoop.io.BytesWritable")
    files = _split_files(rdd)

    def with_path(partition: int, records: Iterator) -> Iterator[tuple]:
        return ((files[partition], key, value) for key, value in records)

    return spark.createDataFrame(rdd.mapPartitionsWithIndex(with_path), "path string, key int, value binary", verifySchema=False)


def located_records(records: DataFrame) -> DataFrame:
    """Raw records of files stored as ``.../sensor=<name>/file=<name>/...``,
    names percent-encoded, with the sensor and file their location tells."""
    def part(name: str) -> Column:
        encoded = F.regexp_extract("path", f"/{name}=([^/]*)/", 1)
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))  # in a path, a plus is no blank

    return records.select(part("sensor").alias("sensor"), part("file").alias("file_path"), "key", "value")


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per ``(file_path, key)``.

    Rows that share the pair are whole copies (a slice loaded twice), so any
    one of them stands for all.  The shuffle is hashed on the full pair,
    which spreads evenly however skewed sensors or files are.
    """
    return raw.select("sensor", "file_path", "key", "value").dropDuplicates(["file_path", "key"])


def split_registered(records: DataFrame, sensors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join records to the sensor registry.

    Returns ``(registered, quarantined)``: registered rows carry the sensor's
    ``link_type`` and ``ts_unit``; quarantined rows are those whose sensor is
    not in the registry, with a ``reason``.  Names compare exactly.
    """
    registry = bounded_broadcast(sensors.select(*SENSOR_COLUMNS), MAX_BROADCAST_SENSORS)
    registered = records.join(registry, "sensor", "inner")
    quarantined = records.join(registry.select("sensor"), "sensor", "left_anti").withColumn(
        "reason", F.lit("unregistered_sensor")
    )
    return registered, quarantined


def with_record_header(df: DataFrame, ts_unit: str | None = None) -> DataFrame:
    """Split ``value`` into time, lengths and frame.

    ``ts_unit`` overrides the per-row ``ts_unit`` column when given.  A value
    shorter than 16 bytes gets NULL time and lengths and an empty frame.  A
    frame holds at most ``cap_len`` bytes and never more than are present.
    """
    h = F.when(F.length("value") >= 16, F.hex(F.substring("value", 1, 16)))
    unit = F.lit(ts_unit) if ts_unit is not None else F.col("ts_unit")
    df = df.withColumn("header", h)
    fields = ("ts_sec", "ts_fraction", "cap_len", "orig_len")
    df = df.withColumns({name: hex_uint_le(F.col("header"), 4 * i, 4) for i, name in enumerate(fields)})
    cap = F.col("cap_len")
    scale = F.when(F.lower(unit) == "us", F.lit(1000)).otherwise(F.lit(1))
    present = F.greatest(F.length("value") - 16, F.lit(0))
    frame_len = F.when(cap.isNull(), present).otherwise(F.least(cap, present.cast("long"))).cast("int")
    return df.withColumns(
        {
            "ts_ns": F.col("ts_sec") * F.lit(1_000_000_000) + F.col("ts_fraction") * scale,
            "frame": F.when(frame_len > 0, F.substring("value", 17, frame_len)).otherwise(
                F.lit(b"").cast("binary")
            ),
        }
    ).drop("header", "ts_fraction")


def typed_records(registered: DataFrame) -> DataFrame:
    """Registered raw records (with ``link_type``, ``ts_unit``) as typed
    records, without removing repeated rows."""
    return (
        with_record_header(registered)
        .withColumnRenamed("file_path", "capture_id")
        .withColumn("record_pos", F.col("key").cast("long"))
        .select(*RECORD_COLUMNS)
    )


def read_sequence_records(raw: DataFrame, sensors: DataFrame) -> DataFrame:
    """The typed records table of registered sensors (see module docs)."""
    registered, _ = split_registered(distinct_records(raw), sensors)
    return typed_records(registered)


def quarantined_records(raw: DataFrame, sensors: DataFrame) -> DataFrame:
    """Distinct records whose sensor is missing from the registry."""
    _, quarantined = split_registered(distinct_records(raw), sensors)
    return quarantined.select(
        F.col("file_path").alias("capture_id"), F.col("key").cast("long").alias("record_pos"),
        "sensor", "reason",
    )


def all_records_header(raw: DataFrame, default_ts_unit: str = "us", sensors: DataFrame | None = None) -> DataFrame:
    """Distinct records of every sensor, registered or not, with their header.

    Records of unregistered sensors use ``default_ts_unit``.  Used by audits
    that must see quarantined records too.
    """
    records = distinct_records(raw)
    if sensors is not None:
        registry = bounded_broadcast(sensors.select("sensor", "ts_unit"), MAX_BROADCAST_SENSORS)
        records = records.join(registry, "sensor", "left")
        records = records.withColumn("ts_unit", F.coalesce("ts_unit", F.lit(default_ts_unit)))
    else:
        records = records.withColumn("ts_unit", F.lit(default_ts_unit))
    return (
        with_record_header(records)
        .withColumnRenamed("file_path", "capture_id")
        .withColumn("record_pos", F.col("key").cast("long"))
    )
