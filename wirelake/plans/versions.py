"""A date-partitioned packet table that changes one whole version at a time.

Data files never change.  A version is a small file that lists the partition
folders which make up the table; the newest one counts.  A load or merge writes
its folders first and then adds the next version, so readers, and a run that was
stopped at any point, see either the old table or the new one.  Partitions
without new rows keep their files.  If two writers start from one version, the
slower one fails and changes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wirelake.plans.ingest import DATE_COLUMN, KEY, new_rows, with_capture_date
from wirelake.session import stored

#: Partition column that tells the folders of different writes apart.
WRITE_COLUMN = "write_id"


def _hadoop(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop objects."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    folder, fs = _hadoop(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []


def newest_version(spark: SparkSession, path: str) -> int:
    """The table's version, 0 before its first one."""
    return max((int(name.removesuffix(".json")) for name in _names(spark, f"{path}/versions") if name.endswith(".json") and name[0].isdigit()), default=0)


def _listing(spark: SparkSession, path: str, version: int) -> dict:
    if not version:
        return {"schema": None, "folders": []}
    lines = spark.read.text(f"{path}/versions/{version:08d}.json", wholetext=True).collect()
    return json.loads(lines[0][0])


def _publish(spark: SparkSession, path: str, version: int, listing: dict) -> None:
    """Add ``version``; fails if another writer has added it before."""
    jvm = spark.sparkContext._jvm
    folder, fs = _hadoop(spark, f"{path}/versions")
    fs.mkdirs(folder)
    draft, target = (jvm.org.apache.hadoop.fs.Path(folder, name) for name in (f"_{uuid.uuid4().hex}", f"{version:08d}.json"))
    out = fs.create(draft, False)
    out.write(json.dumps(listing).encode())
    out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(draft), fs.makeQualified(target), no_options)
    except Exception:
        fs.delete(draft, False)
        raise


def read_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table as of ``version``, by default the newest."""
    version = newest_version(spark, path) if version is None else version
    listing = _listing(spark, path, version)
    if listing["schema"] is None:
        raise FileNotFoundError(f"{path} has no version {version}")
    schema = StructType.fromJson(listing["schema"])
    if not listing["folders"]:
        return spark.createDataFrame([], schema)
    with_write = StructType([*schema.fields]).add(WRITE_COLUMN, "string")
    folders = [f"{path}/data/{folder}" for folder in listing["folders"]]
    return spark.read.schema(with_write).option("basePath", f"{path}/data").parquet(*folders).select(*schema.names)


def _write(spark: SparkSession, rows: DataFrame, path: str) -> list[str]:
    """Write rows sorted by time to new partition folders and return those."""
    write = f"{WRITE_COLUMN}={uuid.uuid4().hex}"
    ordered = rows.repartitionByRange(DATE_COLUMN, "ts_ns").sortWithinPartitions(DATE_COLUMN, "ts_ns")
    ordered.write.partitionBy(DATE_COLUMN).parquet(f"{path}/data/{write}")
    return [f"{write}/{name}" for name in _names(spark, f"{path}/data/{write}") if name.startswith(DATE_COLUMN)]


def merge_packets(spark: SparkSession, packets: DataFrame, path: str, replace: bool = True) -> DataFrame:
    """Merge decoded packets into the table at ``path`` and return it.

    With ``replace``, incoming packets take the place of those with the same
    ``(capture_id, record_pos)``, also where the old one has another date;
    otherwise those already there stay.  Incoming rows that repeat a key are
    copies, and one of them is used.
    """
    version = newest_version(spark, path)
    listing = _listing(spark, path, version)
    rows = with_capture_date(packets).dropDuplicates(KEY)
    schema = rows.schema if listing["schema"] is None else StructType.fromJson(listing["schema"])
    kept = listing["folders"]
    if kept and not replace:
        rows = new_rows(rows, read_table(spark, path, version))
    elif kept:
        rows, table = stored(rows, "incoming"), read_table(spark, path, version)
        hit = table.select(DATE_COLUMN, *KEY).join(rows.select(*KEY), KEY, "left_semi").select(DATE_COLUMN).distinct()
        dates = [r[0] for r in hit.collect()]  # one a day at most
        if dates:
            # The partitions that hold an old row are written anew, all others stay.
            touched = {f"{DATE_COLUMN}={date or '__HIVE_DEFAULT_PARTITION__'}" for date in dates}
            kept = [folder for folder in kept if folder.split("/")[1] not in touched]
            of_dates = F.coalesce(F.col(DATE_COLUMN).isin([d for d in dates if d is not None]), F.lit(None in dates))
            rows = rows.select(*schema.names).unionByName(table.where(of_dates).join(rows.select(*KEY), KEY, "left_anti"))
    folders = kept + _write(spark, rows.select(*schema.names), path)
    if folders != listing["folders"] or not version:
        _publish(spark, path, version + 1, {"schema": schema.jsonValue(), "folders": folders})
    return read_table(spark, path)
