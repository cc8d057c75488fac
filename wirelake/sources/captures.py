"""Classic capture files (pcap) in and out.

Reading
-------
An archive of capture files arrives as a binary-file listing: one row per
file with ``path`` and ``content`` (what ``spark.read.format("binaryFile")``
gives).  Framing runs in two Python steps on executors:

1. ``index``: per file, validate the 24-byte header and hop over the record
   headers to cut the file into chunks of whole records, each at most
   ``chunk_bytes`` long.  Boundaries come from the length fields, never from
   guessing, since a payload can look like a header.
2. ``frame``: the chunks are spread over tasks and framed in parallel into
   the ``records`` table (``capture_id`` = path, ``record_pos`` = index of
   the record in its file).

Magic ``a1b2c3d4`` means microsecond times and ``a1b23c4d`` nanoseconds, in
either byte order.  Link types 0, 1, 101, 108 and 113 are accepted; other
magics and link types reject the file with a reason.

Writing
-------
``write_captures`` writes records as nanosecond capture files through a
Spark data source: each task writes its own files (one per link type),
records in ``(ts_ns, capture_id, record_pos)`` order; the job commits by
renaming the task files into place.  An empty selection writes one
header-only file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.session import ship_package

MAGIC_MICROS = 0xA1B2C3D4
MAGIC_NANOS = 0xA1B23C4D
SUPPORTED_LINK_TYPES = (0, 1, 101, 108, 113)
FILE_HEADER_BYTES = 24
RECORD_HEADER_BYTES = 16

#: Largest chunk of whole records framed by one task.
DEFAULT_CHUNK_BYTES = 64 << 20

#: Bytes of chunks or frames that a Python worker gathers before it hands them on.
BATCH_BYTES = 8 << 20

CHUNK_SCHEMA = (
    "capture_id string, link_type int, big_endian boolean, nanos boolean, chunk_no int, "
    "first_record long, body binary"
)
RECORD_SCHEMA = (
    "capture_id string, record_pos long, link_type int, ts_sec long, ts_ns long, cap_len long, "
    "orig_len long, cut boolean, frame binary"
)
INVENTORY_SCHEMA = (
    "path string, bytes long, byte_order string, ts_unit string, snaplen long, link_type long, "
    "records long, first_ts_ns long, last_ts_ns long, status string"
)


def parse_file_header(data: bytes) -> dict:
    """Header facts of a capture file, with ``status``: ``empty``,
    ``short_header``, ``bad_magic``, ``unsupported_link`` or ``ok``."""
    n = len(data)
    out = {"bytes": n, "byte_order": None, "ts_unit": None, "snaplen": None, "link_type": None}
    if n == 0:
        return {**out, "status": "empty"}
    if n < FILE_HEADER_BYTES:
        return {**out, "status": "short_header"}
    for order, name in (("<", "little"), (">", "big")):
        (magic,) = struct.unpack_from(order + "I", data, 0)
        if magic in (MAGIC_MICROS, MAGIC_NANOS):
            snaplen, link = struct.unpack_from(order + "II", data, 16)
            unit = "ns" if magic == MAGIC_NANOS else "us"
            out = {**out, "byte_order": name, "ts_unit": unit, "snaplen": snaplen, "link_type": link, "order": order}
            status = "ok" if link in SUPPORTED_LINK_TYPES else "unsupported_link"
            return {**out, "status": status}
    return {**out, "status": "bad_magic"}


def _hop(data: bytes, order: str) -> Iterator[tuple[int, int, bool]]:
    """Offsets of the records of a valid file: ``(offset, end, cut)``; a cut
    last record ends at the end of the data.  A partial record header at the
    end yields nothing."""
    n = len(data)
    off = FILE_HEADER_BYTES
    fmt = order + "I"
    while off + RECORD_HEADER_BYTES <= n:
        (cap,) = struct.unpack_from(fmt, data, off + 8)
        end = off + RECORD_HEADER_BYTES + cap
        if end > n:
            yield off, n, True
            return
        yield off, end, False
        off = end


_CHUNK_ARROW = pa.schema([
    ("capture_id", pa.string()), ("link_type", pa.int32()), ("big_endian", pa.bool_()),
    ("nanos", pa.bool_()), ("chunk_no", pa.int32()), ("first_record", pa.int64()), ("body", pa.binary()),
])


def _content(column: pa.Array, i: int) -> memoryview:
    """The bytes of one row, in place; null counts as empty."""
    return memoryview(column[i].as_buffer() if column[i].is_valid else b"")


def _bounded(rows: Iterator[tuple], schema: pa.Schema, max_rows: int, max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows, whose last value holds their bytes, as batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) >= max_rows or size >= max_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[tuple]:
    for batch in batches:
        for i, path in enumerate(batch.column("path").to_pylist()):
            data = _content(batch.column("content"), i)
            head = parse_file_header(data)
            if head["status"] != "ok":
                continue
            facts = path, head["link_type"], head["order"] == ">", head["ts_unit"] == "ns"
            start, first, count, chunk_no = None, 0, 0, 0
            last_end = FILE_HEADER_BYTES
            for off, end, _ in _hop(data, head["order"]):
                if start is None:
                    start, first = off, count
                if end - start > chunk_bytes and off > start:
                    yield *facts, chunk_no, first, data[start:off]
                    chunk_no += 1
                    start, first = off, count
                count += 1
                last_end = end
            if start is not None:
                yield *facts, chunk_no, first, data[start:last_end]


def index_files(batches: Iterator[pa.RecordBatch], chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut each accepted file into chunks of whole records (step 1)."""
    return _bounded(_chunks(batches, chunk_bytes), _CHUNK_ARROW, 4096)


_RECORD_ARROW = pa.schema([
    ("capture_id", pa.string()), ("record_pos", pa.int64()), ("link_type", pa.int32()), ("ts_sec", pa.int64()),
    ("ts_ns", pa.int64()), ("cap_len", pa.int64()), ("orig_len", pa.int64()), ("cut", pa.bool_()),
    ("frame", pa.binary()),
])


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        facts = batch.select(["capture_id", "link_type", "big_endian", "nanos", "first_record"]).to_pylist()
        for i, chunk in enumerate(facts):
            body = _content(batch.column("body"), i)
            hdr = struct.Struct((">" if chunk["big_endian"] else "<") + "IIII")
            n = len(body)
            off, pos = 0, chunk["first_record"]
            while off + RECORD_HEADER_BYTES <= n:
                sec, frac, cap, orig = hdr.unpack_from(body, off)
                end = off + RECORD_HEADER_BYTES + cap
                cut = end > n
                frame = body[off + RECORD_HEADER_BYTES: min(end, n)]
                ts_ns = sec * 1_000_000_000 + (frac if chunk["nanos"] else frac * 1000)
                yield chunk["capture_id"], pos, chunk["link_type"], sec, ts_ns, len(frame) if cut else cap, orig, cut, frame
                pos += 1
                off = end


def frame_chunks(batches: Iterator[pa.RecordBatch], rows_per_batch: int = 4096) -> Iterator[pa.RecordBatch]:
    """Frame the records of each chunk (step 2)."""
    return _bounded(_frames(batches), _RECORD_ARROW, rows_per_batch)


def read_capture_files(files: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES, partitions: int | None = None) -> DataFrame:
    """The records table of a capture-file listing (``path``, ``content``).

    Rejected, empty and header-only files give no rows; a cut last record
    gives a row with ``cut`` true and the bytes present.
    """
    spark = files.sparkSession
    ship_package(spark)
    chunks = files.select("path", "content").mapInArrow(
        lambda it: index_files(it, chunk_bytes), CHUNK_SCHEMA
    )
    chunks = chunks.repartition(partitions) if partitions else chunks.repartition("capture_id", "chunk_no")
    return chunks.mapInArrow(frame_chunks, RECORD_SCHEMA)


def inventory_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per file: header facts, complete records, time span and status."""
    for batch in batches:
        out: dict[str, list] = {k: [] for k in ("path", "bytes", "byte_order", "ts_unit", "snaplen", "link_type", "records", "first_ts_ns", "last_ts_ns", "status")}
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            data = _content(contents, i)
            head = parse_file_header(data)
            status = head["status"]
            records = first = last = None
            if status == "ok":
                records, cut = 0, False
                nanos = head["ts_unit"] == "ns"
                fmt = struct.Struct(head["order"] + "II")
                for off, _, is_cut in _hop(data, head["order"]):
                    if is_cut:
                        cut = True
                        break
                    sec, frac = fmt.unpack_from(data, off)
                    ts = sec * 1_000_000_000 + (frac if nanos else frac * 1000)
                    first = ts if first is None else min(first, ts)
                    last = ts if last is None else max(last, ts)
                    records += 1
                tail = len(data) - FILE_HEADER_BYTES
                if not cut and tail > 0:
                    consumed = sum(end - off for off, end, _ in _hop(data, head["order"]))
                    cut = consumed != tail
                if cut:
                    status = "cut_record"
            keep_header = status in ("ok", "unsupported_link", "cut_record")
            out["path"].append(path)
            out["bytes"].append(head["bytes"])
            out["byte_order"].append(head["byte_order"])
            out["ts_unit"].append(head["ts_unit"])
            out["snaplen"].append(head["snaplen"] if keep_header and status != "cut_record" else None)
            out["link_type"].append(head["link_type"] if keep_header and status != "cut_record" else None)
            out["records"].append(records if status == "ok" else None)
            out["first_ts_ns"].append(first)
            out["last_ts_ns"].append(last)
            out["status"].append(status)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("path", pa.string()), ("bytes", pa.int64()), ("byte_order", pa.string()), ("ts_unit", pa.string()),
            ("snaplen", pa.int64()), ("link_type", pa.int64()), ("records", pa.int64()),
            ("first_ts_ns", pa.int64()), ("last_ts_ns", pa.int64()), ("status", pa.string()),
        ]))


def capture_inventory(files: DataFrame) -> DataFrame:
    """One audit row per file of a capture-file listing."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(inventory_files, INVENTORY_SCHEMA)


def rejected_files(files: DataFrame) -> DataFrame:
    """Files that do not load, with the reason (``empty`` and
    ``short_header`` files load as nothing and are listed too)."""
    inv = capture_inventory(files)
    return inv.filter(~F.col("status").isin("ok", "cut_record")).select("path", F.col("status").alias("reason"))


# --- writing -------------------------------------------------------------------


def file_header(snaplen: int, link_type: int) -> bytes:
    """24-byte little-endian nanosecond capture-file header, version 2.4."""
    return struct.pack("<IHHiIII", MAGIC_NANOS, 2, 4, 0, 0, snaplen, link_type)


def _writer_classes():
    from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

    class CaptureCommit(WriterCommitMessage):
        def __init__(self, files: list[str], records: int):
            self.files = files
            self.records = records

    class CaptureWriter(DataSourceArrowWriter):
        def __init__(self, options: dict):
            self.path = options["path"].rstrip("/")
            self.job = options["job"]
            self.snaplen = int(options.get("snaplen", "65536"))

        def write(self, iterator):
            import pyarrow.fs as pafs
            from pyspark import TaskContext

            ctx = TaskContext.get()
            part = ctx.partitionId() if ctx else 0
            attempt = ctx.attemptNumber() if ctx else 0
            fs, root = pafs.FileSystem.from_uri(self.path) if "://" in self.path else (pafs.LocalFileSystem(), self.path)
            tmp = f"{root}/_temporary/{self.job}"
            fs.create_dir(tmp, recursive=True)
            streams, files, count = {}, [], 0
            try:
                for batch in iterator:
                    recs = batch.column("record").to_pylist()
                    links = batch.column("link_type").to_pylist()
                    named = batch.column("file").to_pylist()
                    for rec, link, file in zip(recs, links, named):
                        link = 1 if link is None else int(link)
                        if (link, file) not in streams:
                            if file is not None:  # rows of one file come together: the last one is done
                                for s in streams.values():
                                    s.close()
                                streams.clear()
                                fs.create_dir(f"{tmp}/{part}-{attempt}", recursive=True)
                            name = f"{tmp}/part-{part:05d}-{attempt}-link{link}.pcap" if file is None else f"{tmp}/{part}-{attempt}/{file}.pcap"
                            streams[link, file] = fs.open_output_stream(name)
                            streams[link, file].write(file_header(self.snaplen, link))
                            files.append(name)
                        streams[link, file].write(rec)
                        count += 1
            finally:
                for s in streams.values():
                    s.close()
            return CaptureCommit(files, count)

        def commit(self, messages):
            import pyarrow.fs as pafs

            fs, root = pafs.FileSystem.from_uri(self.path) if "://" in self.path else (pafs.LocalFileSystem(), self.path)
            moved = 0
            for m in messages:
                for name in m.files:
                    fs.move(name, f"{root}/{name.rsplit('/', 1)[1]}")
                    moved += 1
            if moved == 0:
                with fs.open_output_stream(f"{root}/part-00000-empty.pcap") as s:
                    s.write(file_header(self.snaplen, 1))
            fs.delete_dir(f"{root}/_temporary/{self.job}")

        def abort(self, messages):
            import pyarrow.fs as pafs

            fs, root = pafs.FileSystem.from_uri(self.path) if "://" in self.path else (pafs.LocalFileSystem(), self.path)
            try:
                fs.delete_dir(f"{root}/_temporary/{self.job}")
            except FileNotFoundError:
                pass

    class CaptureDataSource(DataSource):
        @classmethod
        def name(cls):
            return "wirelake_pcap"

        def schema(self):
            return "record binary, link_type int, file string"

        def writer(self, schema, overwrite):
            return CaptureWriter(self.options)

    return CaptureDataSource


def write_captures(records: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ``records`` (``record`` bytes as a nanosecond capture record,
    ``link_type``, ``ts_ns``, ``capture_id``, ``record_pos``, optionally
    ``cap_len``) as capture files under ``path``.

    Rows are range-partitioned and sorted on ``(ts_ns, capture_id,
    record_pos)``, so files in name order hold the records in time order.
    The snap length written covers the longest frame in the selection.
    ``path`` must not hold capture files yet, which would mix two selections.
    """
    order = ["ts_ns", "capture_id", "record_pos"]
    ranged = records.repartitionByRange(partitions, *order) if partitions else records.repartitionByRange(*order)
    _save(records, ranged.sortWithinPartitions(*order).withColumn("file", F.lit(None).cast("string")), path)


def write_named_captures(records: DataFrame, path: str) -> None:
    """Write ``records`` as in ``write_captures``, each into the capture file that
    its ``file`` column names.

    A file is written by one task, which streams its records in time order.
    """
    _save(records, records.repartition("file").sortWithinPartitions("file", "ts_ns", "capture_id", "record_pos"), path)


def _save(records: DataFrame, ordered: DataFrame, path: str) -> None:
    spark = records.sparkSession
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/*.pcap")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.globStatus(pattern):
        raise FileExistsError(f"{path} already holds capture files")
    # A path without a scheme means the cluster's file system, also to the writers.
    path = fs.makeQualified(pattern.getParent()).toString()
    path = path.replace("file:/", "file:///", 1) if not path.startswith("file://") else path
    ship_package(spark)
    spark.dataSource.register(_writer_classes())
    # The snap length pass reads only the captured-length column when the
    # rows carry one, not the frames themselves.
    size = F.col("cap_len") if "cap_len" in records.columns else F.length("record") - 16
    longest = records.agg(F.max(size).alias("m")).collect()[0]["m"] or 0
    (
        ordered.select("record", F.col("link_type").cast("int").alias("link_type"), "file")
        .write.format("wirelake_pcap")
        .mode("append")
        .option("job", uuid.uuid4().hex)
        .option("snaplen", str(max(65536, int(longest))))
        .save(path)
    )


def read_capture_dir(spark: SparkSession, path: str) -> DataFrame:
    """List capture files under ``path`` as a binary-file listing."""
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.pcap").load(path)
        .withColumnRenamed("modificationTime", "modification_time")
    )
