"""The raw zone, which stores the latest JSON document for each region-month as a separate file.

Layout under the zone root::

    apartment_trade/deal_ymd=M/lawd_cd=R/apt_trade_M_R.json     the documents
    uploads/                                                    a log of all uploads received
"""

import re
import threading
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    url_decode,
    when,
)

from deedmill.functions.months import batch_month
from deedmill.functions.xml_json import join_pieces
from deedmill.operators.joins import join_lookup
from deedmill.operators.large_documents import ITEM_SEPARATOR, split_large_documents
from deedmill.operators.versions import UPLOAD_ORDER, get_latest_versions
from deedmill.schemas import REGION_MONTH_KEY
from deedmill.session import session_options, apply_tuning_conf
from deedmill.sources.folders import HadoopPath
from deedmill.sources.partitioned import NULL_PARTITION, PartitionedTable
from deedmill.sources.text_files import with_file_digests, write_files
from deedmill.workspace import checkpoint

# Files above this size are split across tasks and read one item at a time.
LARGE_FILE_BYTES = 64 * 1024 * 1024

_DOCUMENTS_DIR = "apartment_trade"
_DOCUMENT_DIR_TEMPLATE = _DOCUMENTS_DIR + "/deal_ymd=%1$s/lawd_cd=%2$s"
_DOCUMENT_PATH_TEMPLATE = _DOCUMENT_DIR_TEMPLATE + "/apt_trade_%1$s_%2$s.json"
_PARTITION_PATH_PATTERN = (
    rf"(?s)\A.*/{_DOCUMENTS_DIR}/deal_ymd=([^/]+)/lawd_cd=([^/]+)/"
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_UPLOAD_LOG_SCHEMA = "upload_id bigint, deal_ymd string, lawd_cd string, landed_at timestamp, batch_month int"
_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"
_LISTING_LOCK = threading.Lock()
# Spark skips empty files, so an empty body is stored as a single byte that is invalid in UTF-8.
_EMPTY_BODY_SENTINEL = b"\xff"


def build_document_dir(deal_ymd: Column, lawd_cd: Column) -> Column:
    """Build the directory path of a region-month's document, relative to the zone root."""
    return format_string(_DOCUMENT_DIR_TEMPLATE, deal_ymd, lawd_cd)


def build_document_path(deal_ymd: Column, lawd_cd: Column) -> Column:
    """Build the file path of a region-month's document, relative to the zone root."""
    return format_string(_DOCUMENT_PATH_TEMPLATE, deal_ymd, lawd_cd)


def _escape_partition_value(key: str) -> Column:
    """Escape a key column for use in a directory name, compatible with partition discovery."""
    value = col(key)
    for character in "%/\\:=":
        value = replace(value, lit(character), lit(f"%{ord(character):02X}"))
    return when(col(key) == "", NULL_PARTITION).otherwise(value)


def _unescape_partition_value(text: Column) -> Column:
    """Decode ``%XX`` escapes in ``text``, preserving plus signs and other percent signs."""
    sanitized = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return url_decode(replace(sanitized, lit("+"), lit("%2B")))


def _extract_partition_keys() -> list[Column]:
    """Extract the month and region from a scanned file's path as unescaped strings."""
    key_cols = []
    for group, key in enumerate(REGION_MONTH_KEY, start=1):
        # The path is a URI, so partition values are escaped twice.
        dir_value = _unescape_partition_value(
            regexp_extract("_metadata.file_path", _PARTITION_PATH_PATTERN, group)
        )
        value = _unescape_partition_value(
            regexp_replace(dir_value, rf"\A{NULL_PARTITION}\z", "")
        )
        key_cols.append(coalesce(value, lit("")).alias(key))
    return key_cols


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _build_escaped_path() -> Column:
    return build_document_path(*map(_escape_partition_value, REGION_MONTH_KEY)).alias(
        "name"
    )


class RawZone:
    """Reads and writes raw documents. Each write overwrites only the keys it contains."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = HadoopPath(spark, root)

    @property
    def _ledger(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.folder.path("uploads"), _UPLOAD_LOG_SCHEMA, ["batch_month"]
        )

    def put(self, documents_df: DataFrame) -> None:
        """Write one ``body`` per region-month, overwriting the existing document even if newer."""
        content = when(col("body") == "", _EMPTY_BODY_SENTINEL).otherwise(
            col("body").cast("binary")
        )
        write_files(
            documents_df.select(_build_escaped_path(), content.alias("content")),
            self.folder.uri,
        )

    def put_pieces(self, pieces: DataFrame) -> None:
        """Write one file per key from :func:`~deedmill.operators.fetches.build_document_fragments`.

        Fragments are sorted and streamed to the file, so no task holds a whole document in memory.
        """
        content = col("piece").cast("binary").alias("content")
        sorted_df = (
            pieces.select(_build_escaped_path(), "page_no", content)
            .repartition("name")
            .dropDuplicates(["name", "page_no"])
            .sortWithinPartitions("name", "page_no")
        )
        write_files(sorted_df, self.folder.uri, join_pieces)

    def land(self, uploads_df: DataFrame) -> None:
        """Land a batch of uploads, skipping any superseded by a newer upload for the same key.

        Batches may be duplicated or arrive out of order. The upload log is written first, so an
        older upload cannot win even if this batch fails; retry the batch to complete it.
        """
        upload_log = self._ledger
        months = upload_log.append(uploads_df.drop("body").select("*", batch_month()))
        latest_df = get_latest_versions(upload_log.read(months), UPLOAD_ORDER)
        self.put(
            join_lookup(
                uploads_df, latest_df.select("upload_id"), ["upload_id"], "left_semi"
            )
        )

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read each file's ``body`` and partition keys, optionally only for the given ``months``.

        Large files are split into several smaller documents that together hold the same items.
        Files outside the region-month partition directories are ignored.
        """
        dir_names = [_DOCUMENTS_DIR]
        if months is not None:
            dir_names = [
                f"{_DOCUMENTS_DIR}/deal_ymd={key}" for key in sorted(set(months))
            ]
        paths = [self.folder.path(name) for name in dir_names if self.folder.has(name)]
        files_df = self._scan(paths, "binaryFile", _BINARY_FILE_SCHEMA).filter(
            col("path").rlike(_PARTITION_PATH_PATTERN)
        )
        key_cols = _extract_partition_keys()
        content = col("content")
        body = (
            when(content == _EMPTY_BODY_SENTINEL, "")
            .otherwise(content.cast("string"))
            .alias("body")
        )
        # This filter is evaluated against the file listing, without opening any files.
        is_large = col("_metadata.file_size") > LARGE_FILE_BYTES
        large_files = (
            files_df.filter(is_large).select("path", struct(*key_cols)).collect()
        )
        if not large_files:
            return files_df.select(*key_cols, body)

        # Load the few large files by path to avoid listing the zone again.
        keys_by_path = {_escape_glob(path): key for path, key in large_files}
        position = struct("_metadata.file_block_start", monotonically_increasing_id())
        records_df = self._scan(
            list(keys_by_path), "text", "value string", lineSep=ITEM_SEPARATOR
        )
        records_df = records_df.select(*key_cols, "value", position.alias("position"))
        split_df, unsplittable_df = split_large_documents(records_df)
        unsplittable_keys = set(unsplittable_df.collect())
        unsplittable_paths = [
            path for path, key in keys_by_path.items() if key in unsplittable_keys
        ]
        unsplit_df = self._scan(
            unsplittable_paths, "binaryFile", _BINARY_FILE_SCHEMA
        ).select(*key_cols, body)
        return split_df.union(files_df.filter(~is_large).select(*key_cols, body)).union(
            unsplit_df
        )

    def _scan(
        self, paths: Sequence[str], source: str, schema: str, **options: str
    ) -> DataFrame:
        """Recursively read all files at or under ``paths``.

        Partition discovery is disabled because its cost is quadratic in the number of directories.
        """
        apply_tuning_conf(self.spark)
        reader = self.spark.read.schema(schema).options(**options)
        if not paths:
            return reader.parquet()
        # List all directories in one job. By default each month gets a job with a task per region.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        listing_conf = {
            f"{_PARTITION_DISCOVERY_PREFIX}.threshold": "1",
            f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": parallelism,
        }
        with _LISTING_LOCK, session_options(self.spark, listing_conf):
            return reader.load(paths, source, recursiveFileLookup=True)

    def describe(self, keys_df: DataFrame) -> DataFrame:
        """Add each key's ``object_key`` and the size and hash computed from its stored file."""
        paths_df = keys_df.select("*", _build_escaped_path())
        digests_df = checkpoint(with_file_digests(paths_df, self.folder.uri))
        digest = col("sha256")
        is_empty = digest == sha2(lit(_EMPTY_BODY_SENTINEL), 256)
        return digests_df.select(
            *keys_df.columns,
            build_document_path(*map(col, REGION_MONTH_KEY)).alias("object_key"),
            when(is_empty, 0).otherwise(col("n_bytes")).alias("body_bytes"),
            when(is_empty, sha2(lit(""), 256)).otherwise(digest).alias("body_sha256"),
        )

    def inventory(self) -> DataFrame:
        """Return the latest upload for each landed key, with the stored file's size and hash."""
        uploads_by_key = self._ledger.read().distinct().groupBy(*REGION_MONTH_KEY)
        latest_df = uploads_by_key.agg(
            F.max(struct(*UPLOAD_ORDER)).alias("latest"), count("*").alias("n_uploads")
        )
        return self.describe(latest_df).select(
            *REGION_MONTH_KEY,
            "object_key",
            "latest.upload_id",
            "latest.landed_at",
            "n_uploads",
            "body_bytes",
            "body_sha256",
        )
