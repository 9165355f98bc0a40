"""Where jobs keep what they write.

Output tables live under one root folder as Parquet datasets, one folder per
table.  On a cluster the root is shared storage; by default it is a
``gapscope`` folder inside the session's ``spark.sql.warehouse.dir``.  Scratch
tables that only cut lineage go under the folder the session names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import contextlib
import hashlib
import json
import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


# Updates of a keyed or partly replaced table that may pile up before they are merged.
MERGE_AFTER = 50


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of this session.

    On a cluster it must be configured, as it has to be shared.  A local session without
    one gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("No checkpoint folder: set spark.checkpoint.dir to a folder on shared storage.")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="gapscope-checkpoints-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def default_output_root(spark: SparkSession) -> str:
    """Default root for written tables: ``<spark.sql.warehouse.dir>/gapscope``."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/gapscope"


_scopes = threading.local()


@contextlib.contextmanager
def scratch_scope(spark: SparkSession):
    """Delete, on exit, the scratch tables :func:`materialize` wrote inside the
    block.  Use it only around work whose results are written elsewhere before
    the block ends; DataFrames still reading a scratch table must not outlive it.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    made: list[str] = []
    stack.append(made)
    try:
        yield
    finally:
        stack.pop()
        for path in made:
            delete_path(spark, path)


def write_scratch(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to a fresh folder under the checkpoint root; return it read
    back, and the folder.

    This cuts the lineage: later stages, including re-runs after a lost executor,
    read the written rows instead of recomputing them, so nondeterministic inputs
    (shuffle order, partition ids) are fixed once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/gapscope-{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """:func:`write_scratch` for tables that live until the enclosing
    :func:`scratch_scope`, if any, ends."""
    written, path = write_scratch(df, label)
    stack = getattr(_scopes, "stack", None)
    if stack:
        stack[-1].append(path)
    return written


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created (scratch tables only)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def landed_namespace(landed_dir: str) -> str:
    """Folder name that keeps outputs of different landed folders (and of
    different library versions, whose stored state may differ) apart."""
    from gapscope import __version__

    name = landed_dir.rstrip("/").rsplit("/", 1)[-1] or "landed"
    digest = hashlib.sha1(landed_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{name}-{digest}-v{__version__}"


class TableStore:
    """Named Parquet tables under one root folder.

    A table is never changed in place.  Each write goes to a folder of its own, a
    *version*, and counts from the moment a small commit file, which also holds the schema,
    appears next to it.  So readers always find a whole table, jobs can write the same
    table at the same time (the last commit wins), and a write that fails changes nothing.
    A write replaces the table or some parts of it, or adds rows to it.

    Versions are numbered: a write that starts after another was committed gets the higher
    number, whatever the clocks of the machines say.

    Tables that belong together are read through a *release*, one commit that names the
    versions of each.

    Without an explicit root, tables go to the default output root, in a folder
    per landed source, so stateful jobs over different inputs never mix.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, landed_dir: str | None = None):
        self.spark = spark
        if root is None:
            root = default_output_root(spark)
            if landed_dir is not None:
                root = f"{root}/{landed_namespace(landed_dir)}"
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _file_system(self, path: str):
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    # Commits ------------------------------------------------------------------

    def _committed(self, name: str) -> list[str]:
        folder, files = self._file_system(f"{self.path(name)}/commits")
        if not files.exists(folder):
            return []
        found = (str(f.getPath().getName()) for f in files.listStatus(folder))
        return sorted(n for n in found if not n.startswith("."))

    def _new_version(self, name: str, kind: str, number: int | None = None) -> str:
        if number is None:
            committed = self._committed(name)
            number = 1 + int(committed[-1].split("-")[0]) if committed else 1
        return f"{number:020d}-{kind}-{uuid.uuid4().hex}"

    def _commit(self, name: str, version: str, content: dict) -> None:
        # Written under a hidden name first, so that readers never see half a commit.
        draft, files = self._file_system(f"{self.path(name)}/commits/.{version}")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        commit, _ = self._file_system(f"{self.path(name)}/commits/{version}")
        if not files.rename(draft, commit):
            raise RuntimeError(f"Could not commit {commit}")

    def _content(self, name: str, version: str) -> dict:
        commit, files = self._file_system(f"{self.path(name)}/commits/{version}")
        stream = files.open(commit)
        content = json.loads(bytes(stream.readAllBytes()).decode())
        stream.close()
        return content

    def commits(self, name: str) -> list[str]:
        """Versions that make up the table: the last full one and what was added since,
        without those that have been merged into another."""
        names = self._committed(name)
        full = [i for i, n in enumerate(names) if "-full-" in n]
        names = names[full[-1] :] if full else names
        merged = {old for n in names if "-packed-" in n for old in self._content(name, n)["merged"]}
        return [n for n in names if n not in merged]

    # Writing ------------------------------------------------------------------

    def _write(self, name: str, df: DataFrame, version: str, layout: tuple[str, ...] = (), **content) -> str:
        writer = df.write.option("compression", "snappy")
        if layout:
            writer = writer.partitionBy(*layout)
        writer.parquet(f"{self.path(name)}/data/version={version}")
        self._commit(name, version, {"schema": df.schema.jsonValue(), **content})
        return version

    def put(self, name: str, df: DataFrame, layout: tuple[str, ...] = ()) -> str:
        """Make ``df`` the whole of table ``name`` and return the version.

        Rows with equal values of the ``layout`` columns share folders, which filters on
        these columns read alone.
        """
        return self._write(name, df, self._new_version(name, "full"), layout)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Make ``df`` the whole of table ``name`` and read it back."""
        return self.read_versions(name, [self.put(name, df)])

    def add(self, name: str, df: DataFrame) -> str:
        """Add the rows of ``df`` to table ``name``, created when missing; return their version."""
        return self._write(name, df, self._new_version(name, "more"))

    def replace_parts(self, name: str, df: DataFrame, column: str, values: list[str]) -> None:
        """Replace the rows whose ``column`` has one of ``values`` by ``df``; other rows stay."""
        self._write(name, df, self._new_version(name, "more"), (column,), column=column, values=values)
        versions = self.commits(name)
        if len(versions) > MERGE_AFTER:
            parts = {value for version in versions for value in self._content(name, version)["values"]}
            self.merge(name, self.read_versions(name, versions), versions, (column,), column=column, values=sorted(parts))

    def merge(self, name: str, rows: DataFrame, versions: list[str], layout: tuple[str, ...] = (), **content) -> None:
        """Store ``rows``, which say the same as ``versions``, in their place.

        Versions committed meanwhile stay as they are.
        """
        number = int(versions[-1].split("-")[0])
        self._write(name, rows, self._new_version(name, "packed", number), layout, merged=versions, **content)

    def append(self, name: str, df: DataFrame) -> None:
        """Append to a plain folder of Parquet files, as streams write them."""
        df.write.mode("append").option("compression", "snappy").parquet(self.path(name))

    # Reading ------------------------------------------------------------------

    def _rows(self, name: str, versions: list[str]) -> DataFrame:
        """The rows of some versions, with the version that brought each."""
        last = self._content(name, versions[-1])
        schema = StructType([*StructType.fromJson(last["schema"]).fields, StructField("version", StringType())])
        folder = f"{self.path(name)}/data"
        reader = self.spark.read.schema(schema).option("basePath", folder)
        rows = reader.parquet(*(f"{folder}/version={v}" for v in versions)).select(*schema.names)
        if "column" not in last:
            return rows
        # Only rows whose part no later version has replaced.
        replaced, living = set(), F.lit(False)
        for version in reversed(versions):
            living = living | ((F.col("version") == version) & ~F.col(last["column"]).isin(sorted(replaced)))
            replaced.update(self._content(name, version)["values"])
        return rows.where(living)

    def read_versions(self, name: str, versions: list[str]) -> DataFrame:
        return self._rows(name, versions).drop("version")

    def read(self, name: str) -> DataFrame:
        versions = self.commits(name)
        return self.read_versions(name, versions) if versions else self.spark.read.parquet(self.path(name))

    def read_with_versions(self, name: str) -> DataFrame:
        """The table with column ``version``: the write that brought each row."""
        return self._rows(name, self.commits(name))

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    # Keyed tables -------------------------------------------------------------

    def upsert(self, name: str, updates: DataFrame, keys: list[str]) -> None:
        """Store new values of some keys, at most one row each, without touching other
        rows; :meth:`latest` reads the newest.  Storing an update again changes nothing.

        After many updates, the newest rows are written together, so that reading stays
        quick.
        """
        self._write(name, updates, self._new_version(name, "more"), keys=keys)
        versions = self.commits(name)
        if len(versions) > MERGE_AFTER:
            self.merge(name, self._newest(name, versions), versions, keys=keys)

    def _newest(self, name: str, versions: list[str]) -> DataFrame:
        rows, keys = self._rows(name, versions), self._content(name, versions[-1])["keys"]
        columns = [c for c in rows.columns if c != "version"]
        if len(versions) == 1:  # an update has one row for each key
            return rows.select(*columns)
        values = F.struct(*(c for c in columns if c not in keys))
        newest = rows.groupBy(*keys).agg(F.max_by(values, "version").alias("_newest"))
        return newest.select(*(F.col(c) if c in keys else F.col(f"_newest.{c}").alias(c) for c in columns))

    def latest(self, name: str) -> DataFrame:
        """The newest row of each key of a table written by :meth:`upsert`."""
        return self._newest(name, self.commits(name))

    # Releases -----------------------------------------------------------------

    def publish(self, release: str, tables: dict[str, list[str]]) -> None:
        """Make versions of several tables readable together, all at the same moment."""
        self._commit(release, self._new_version(release, "full"), {"tables": tables})

    def released(self, release: str) -> dict[str, list[str]]:
        """The versions that the newest release names, by table; empty before the first."""
        commits = self.commits(release)
        return self._content(release, commits[-1])["tables"] if commits else {}

    def read_release(self, release: str) -> dict[str, DataFrame]:
        """The tables of the newest release; an error before the first."""
        tables = self.released(release)
        if not tables:
            raise LookupError(f"No {release} in {self.root}: it has not been built yet")
        return {name: self.read_versions(name, versions) for name, versions in tables.items()}


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a named view, recomputed from its tables on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
