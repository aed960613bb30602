"""A folder of Parquet tables published all-or-nothing through a versioned manifest.

Every write of a table goes to a new version folder ``<root>/<table>/v-<token>`` that no reader
knows about. A run publishes by writing one manifest file that maps every table to its folders
and renaming it into ``<root>/_manifest/<sequence>.json``; the rename is the commit. Readers take
the highest sequence. A run that stops before the rename leaves the published state exactly as
it was, and a restarted run simply writes new versions. Old versions stay, but for those that
``drop_superseded`` deletes because nobody may read them any more.

File operations go through the Hadoop FileSystem of the session, so the root may be on any
file system the cluster can reach whose rename is atomic and refuses an existing target (HDFS,
ABFS, a local or network disk); that refusal is what turns two concurrent commits of the same
sequence number into one success and one ``StoreConflict``. On an object store without atomic
rename, keep the manifests on such a file system or use a table format with a transaction log.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.schemas import ALL_TABLES, TableSpec
from encore.session import empty_frame

MANIFEST_DIR = "_manifest"
#: Data folders that this process has written.
_written: set[str] = set()


class StoreConflict(RuntimeError):
    """Another run committed between this run's read and its commit."""


class TableStore:
    """Read, stage and commit the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- manifest -------------------------------------------------------------------------
    def _manifest_dir(self):
        return self._path(f"{self.root}/{MANIFEST_DIR}")

    def _latest(self) -> tuple[int, dict]:
        d = self._manifest_dir()
        if not self._fs.exists(d):
            return 0, {"tables": {}}
        seqs = []
        for st in self._fs.listStatus(d):
            name = st.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                seqs.append(int(name[:-5]))
        if not seqs:
            return 0, {"tables": {}}
        seq = max(seqs)
        stream = self._fs.open(self._path(f"{self.root}/{MANIFEST_DIR}/{seq:010d}.json"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return seq, json.loads(text)

    def version(self) -> int:
        """Sequence number of the published state (0 when nothing was ever published)."""
        return self._latest()[0]

    def meta(self) -> dict:
        """Small values committed with the tables, such as a stream's last applied epoch."""
        return dict(self._latest()[1].get("meta", {}))

    def tables(self) -> dict[str, str]:
        """Published table name -> list of data folders (a base version plus appended deltas)."""
        return dict(self._latest()[1]["tables"])

    # -- reading --------------------------------------------------------------------------
    def read(self, name: str, spec: TableSpec | None = None) -> DataFrame | None:
        paths = self.tables().get(name)
        if paths is None:
            return None
        return self.read_paths(paths, spec or ALL_TABLES.get(name))

    def read_paths(self, paths, spec: TableSpec | None = None) -> DataFrame:
        """All data folders of a table: one scan with a declared schema, else one scan each."""
        reader = self.spark.read
        if spec is not None:
            return reader.schema(spec.schema).parquet(*paths).select(*spec.names)
        frames = [reader.parquet(p) for p in paths]
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f)
        return df

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        """The published table, or an empty table with the spec's schema."""
        df = self.read(spec.name, spec)
        if df is None:
            df = empty_frame(self.spark, spec.schema)
        return df

    # -- writing --------------------------------------------------------------------------
    def stage(self, name: str, df: DataFrame) -> str:
        """Write one table to a fresh, unpublished version folder and return its path."""
        path = self.new_folder(name)
        df.write.parquet(path)
        return path

    def new_folder(self, name: str) -> str:
        """Path of a fresh version folder of a table."""
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        _written.add(path)
        return path

    def drop_superseded(self, names) -> list[str]:
        """Delete the data folders of tables that are no longer published.

        Only folders that this process has written are deleted. The others are returned: whoever
        owns the store has to delete them.
        """
        published, left = self.tables(), []
        for name in names:
            table = self._path(f"{self.root}/{name}")
            current = {p.rsplit("/", 1)[-1] for p in published.get(name, [])}
            for status in self._fs.listStatus(table) if self._fs.exists(table) else []:
                version = status.getPath().getName()
                path = f"{self.root}/{name}/{version}"
                if version in current:
                    continue
                if path in _written:
                    self._fs.delete(status.getPath(), True)
                    _written.discard(path)
                else:
                    left.append(path)
        return left

    def commit(self, replaced: Mapping[str, str], appended: Mapping[str, str] | None = None,
               expected_version: int | None = None, drop: tuple[str, ...] = (),
               meta: Mapping | None = None) -> int:
        """Publish staged folders (plus every unchanged table) as one new state.

        ``replaced`` tables get the staged folder as their whole content; ``appended`` tables
        keep their folders and gain the staged one.
        """
        seq, manifest = self._latest()
        if expected_version is not None and seq != expected_version:
            raise StoreConflict(f"store moved from version {expected_version} to {seq}")
        tables = {k: list(v) for k, v in manifest["tables"].items()}
        for name in drop:
            tables.pop(name, None)
        for name, path in replaced.items():
            tables[name] = [path]
        for name, path in (appended or {}).items():
            tables[name] = tables.get(name, []) + [path]
        merged_meta = dict(manifest.get("meta", {}))
        merged_meta.update(meta or {})
        body = json.dumps({"tables": tables, "meta": merged_meta}, sort_keys=True).encode("utf-8")
        self._fs.mkdirs(self._manifest_dir())
        tmp = self._path(f"{self.root}/{MANIFEST_DIR}/.pending-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(body))
        finally:
            out.close()
        target = self._path(f"{self.root}/{MANIFEST_DIR}/{seq + 1:010d}.json")
        if not self._fs.rename(tmp, target):
            raise StoreConflict(f"could not commit version {seq + 1}")
        return seq + 1

    def publish(self, replace: Mapping[str, DataFrame] | None = None,
                append: Mapping[str, DataFrame | str] | None = None,
                expected_version: int | None = None, drop: tuple[str, ...] = (),
                meta: Mapping | None = None) -> int:
        """Write every table, then commit them together; a failure publishes nothing.

        ``replace`` maps a table to its whole new content; ``append`` to rows added to it, or to
        the folder where ``stage`` has written them.
        """
        replaced = {n: self.stage(n, df) for n, df in (replace or {}).items()}
        appended = {n: df if isinstance(df, str) else self.stage(n, df) for n, df in (append or {}).items()}
        return self.commit(replaced, appended, expected_version, drop, meta)

    def staging(self) -> "Staging":
        return Staging(self)

    def row_counts(self, names) -> DataFrame:
        """One row per table: table_name and row_count of the published version."""
        parts = []
        for name in names:
            df = self.read(name)
            if df is None:
                df = empty_frame(self.spark, ALL_TABLES[name].schema)
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                           .select(F.lit(name).alias("table_name"), "row_count"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class Staging:
    """Tables of one run written to unpublished folders, then committed together.

    ``replace`` and ``append`` write a table and return it read back from its new folder, so
    later steps of the run (and the checks before the commit) read materialised data instead of
    recomputing the lineage that produced it.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.expected = store.version()
        self.replaced: dict[str, str] = {}
        self.appended: dict[str, str] = {}

    def replace(self, name: str, df: DataFrame, spec: TableSpec | None = None) -> DataFrame:
        spec = spec or ALL_TABLES.get(name)
        path = self.store.stage(name, df.select(*spec.names) if spec is not None else df)
        self.replaced[name] = path
        return self.store.read_paths([path], spec)

    def append(self, name: str, df: DataFrame, spec: TableSpec | None = None) -> DataFrame:
        spec = spec or ALL_TABLES.get(name)
        path = self.store.stage(name, df.select(*spec.names) if spec is not None else df)
        self.appended[name] = path
        return self.store.read_paths([path], spec)

    def replace_many(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """``replace`` for several tables, written concurrently."""
        from encore.parallel import run_all

        return run_all({n: (lambda n=n, df=df: self.replace(n, df)) for n, df in tables.items()})

    def append_many(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """``append`` for several tables, written concurrently."""
        from encore.parallel import run_all

        return run_all({n: (lambda n=n, df=df: self.append(n, df)) for n, df in tables.items()})

    def commit(self, meta: Mapping | None = None) -> int:
        return self.store.commit(self.replaced, self.appended, self.expected, (), meta)


class Lazy:
    """Stand-in for ``Staging`` that keeps every table as a lazy DataFrame and writes nothing."""

    def replace(self, name: str, df: DataFrame, spec: TableSpec | None = None) -> DataFrame:
        return df

    def append(self, name: str, df: DataFrame, spec: TableSpec | None = None) -> DataFrame:
        return df

    def replace_many(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return dict(tables)

    def append_many(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return dict(tables)
