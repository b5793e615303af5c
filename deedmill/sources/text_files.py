"""Write rows to individually named files, which Spark does not support, and checksum them."""

import hashlib
import posixpath
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop ``fs.s3a.*`` settings to the equivalent Arrow options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_HADOOP_SCHEMES = ("hdfs", "viewfs")
_BLOCK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class Target:
    """A fully qualified Hadoop path and the session settings needed to access it."""

    root: str
    settings: dict[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "Target":
        """Build a target from the Hadoop configuration. Per-bucket settings take precedence."""
        scheme, bucket = urlsplit(root)[:2]
        prefixes = ["fs.s3a.", f"fs.s3a.bucket.{bucket}."] if scheme == "s3a" else []
        prefixes = [""] if scheme in _HADOOP_SCHEMES else prefixes
        settings = {}
        for prefix in prefixes:
            hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
            settings.update(hadoop_conf.getPropsWithPrefix(prefix))
        return cls(root, settings)

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow filesystem and the root path within it."""
        uri, settings = urlsplit(self.root), self.settings
        if uri.scheme == "file":
            return fs.LocalFileSystem(), self.root.removeprefix("file:")
        if uri.scheme == "s3a":
            filesystem = fs.S3FileSystem(
                scheme=(
                    "http"
                    if settings.get("connection.ssl.enabled") == "false"
                    else "https"
                ),
                force_virtual_addressing=settings.get("path.style.access") != "true",
                **{
                    name: settings[key]
                    for key, name in _S3_OPTIONS.items()
                    if settings.get(key)
                },
            )
            return filesystem, self.root.removeprefix("s3a://")
        if uri.scheme in _HADOOP_SCHEMES:
            name_node = f"{uri.scheme}://{uri.netloc}"
            return fs.HadoopFileSystem(name_node, port=0, extra_conf=settings), uri.path
        return fs.FileSystem.from_uri(self.root)


def _write_atomically(
    filesystem: fs.FileSystem, path: str, content: Iterable[bytes]
) -> None:
    """Create or overwrite a file atomically, so readers never see a partial write."""
    parent_dir = posixpath.dirname(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.writelines(content)
        filesystem.move(temp_path, path)
    except Exception:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def write_files(
    df: DataFrame,
    root: str,
    combine: Callable[[Iterator[bytes]], Iterable[bytes]] = iter,
) -> None:
    """Stream each row's binary ``content`` through ``combine`` to ``<root>/<name>`` on executors.

    Rows with the same name must be contiguous within one partition. Task retries are idempotent,
    and any error fails the job.
    """
    target = Target.of(df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = target.open()
        fragments = (
            (name.as_py(), content.as_py())
            for batch in batches
            for name, content in zip(*batch.columns, strict=True)
        )
        for name, file_fragments in groupby(fragments, key=itemgetter(0)):
            _write_atomically(
                filesystem,
                f"{base_path}/{name}",
                combine(map(itemgetter(1), file_fragments)),
            )
        yield from ()

    result_df = df.select("name", "content").mapInArrow(write_partition, "name string")
    result_df.write.format("noop").mode("append").save()


def _compute_digest(
    filesystem: fs.FileSystem, path: str
) -> tuple[int | None, str | None]:
    digest, n_bytes = hashlib.sha256(), 0
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            while block := stream.read(_BLOCK_BYTES):
                digest.update(block)
                n_bytes += len(block)
    except FileNotFoundError:
        return None, None
    return n_bytes, digest.hexdigest()


def with_file_digests(df: DataFrame, root: str) -> DataFrame:
    """Add ``n_bytes`` and ``sha256`` for each file ``<root>/<name>``, or nulls if it is missing."""
    spark = df.sparkSession
    target = Target.of(spark, root)

    @arrow_udf("struct<n_bytes: bigint, sha256: string>")
    def compute_digests(names: pa.Array) -> pa.Array:
        filesystem, base_path = target.open()
        digests = [
            _compute_digest(filesystem, f"{base_path}/{name}")
            for name in names.to_pylist()
        ]
        return pa.array(
            digests, pa.struct({"n_bytes": pa.int64(), "sha256": pa.string()})
        )

    repartitioned_df = df.repartition(spark.sparkContext.defaultParallelism, "name")
    return repartitioned_df.withColumn("digest", compute_digests("name")).select(
        *df.columns, "digest.*"
    )
