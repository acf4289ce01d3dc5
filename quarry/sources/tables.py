"""Parquet tables under one root folder: create, append with new columns, replace.

Each table is a folder of versions (`<root>/<name>/v000001`, ...). A replace writes
a whole new version, an append a new `load-...` folder within the newest one. Both
become visible only when they are complete, so readers never see half of one, a stopped
job can simply run again, and a job may replace a table it has just read. Columns are matched by name on append, and a column
the table lacks is added (older files read it as NULL), which gives schema
evolution without a transactional table format.

Several tables can be replaced as one: their new versions (`v000002-<switch>`) all become
visible with a single file, `<root>/_switched/<switch>`, which is made last.

Paths go through the Hadoop file system of the session, so the same code
works on a local folder, HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = re.compile(r"v(\d{6,})(?:-(\w+))?")
SWITCHED = "_switched"
LOAD_PREFIX = "load-"
WRITTEN = "written"


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job tables that every executor can reach.

    Uses spark.checkpoint.dir when the session names one. A local session without
    it gets a folder in its warehouse directory; on a cluster the setting is
    required. The SparkContext checkpoint directory is set to it when unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_quarry_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_root(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def materialised(df: DataFrame) -> DataFrame:
    """`df` computed once into the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


class TableStore:
    """Named Parquet tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._appended: dict[str, T.StructType] = {}  # by path of the version: its schema after this store's last append
        self._partition_folders: dict[str, list[str]] = {}  # by path of a folder that `overwrite_partitions` completed

    # -------------------------------------------------------------- layout

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def _versions(self, name: str, complete: bool = True) -> list[tuple[int, str]]:
        """Number and path of the table's versions; those that a stopped job left unfinished only if not `complete`."""
        base = f"{self.root}/{name}"
        fs = self._fs(base)
        p = self._Path(base)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            found = VERSION.fullmatch(st.getPath().getName())
            if st.isDirectory() and found:
                mark = f"{self.root}/{SWITCHED}/{found[2]}" if found[2] else f"{base}/{found[0]}/_SUCCESS"
                if not complete or fs.exists(self._Path(mark)):
                    out.append((int(found[1]), f"{base}/{found[0]}"))
        return sorted(out)

    def _next_path(self, name: str) -> str:
        """Path of a new version, past any unfinished one."""
        last = max(self._versions(name, complete=False), default=(0, ""))[0]
        return f"{self.root}/{name}/v{last + 1:06d}"

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return versions[-1][1] if versions else None

    def old_paths(self, name: str) -> list[str]:
        """Folders of the table that no reader needs any more: older versions and those that stopped jobs left."""
        current = self.current_path(name)
        return [path for _, path in self._versions(name, complete=False) if current and path < current]

    def current_folders(self, name: str) -> list[str]:
        """Folders of the table's newest version: its own and those of the appends that were completed."""
        path = self.current_path(name)
        fs = self._fs(path)
        loads = [st.getPath() for st in fs.listStatus(self._Path(path)) if st.getPath().getName().startswith(LOAD_PREFIX)]
        return [path, *(str(p.toString()) for p in loads if fs.exists(self._Path(p, "_SUCCESS")))]

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    # -------------------------------------------------------------- read / write

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        return self.spark.read.option("mergeSchema", "true").parquet(*self.current_folders(name))

    def schema(self, name: str) -> T.StructType:
        return self.read(name).schema

    def ensure_version(self, name: str) -> str:
        """Path of the newest version, creating an empty first version when there is none."""
        path = self.current_path(name)
        if path is None:
            path = self._next_path(name)
            fs = self._fs(path)
            fs.mkdirs(self._Path(path))
            fs.create(self._Path(path, "_SUCCESS"), True).close()
        return path

    def create_if_absent(self, name: str, schema: T.StructType) -> None:
        if not self.exists(name):
            empty = self.spark.createDataFrame([], schema)
            empty.write.mode("errorifexists").parquet(self._next_path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows matched by column name; new columns are added at the end.

        The schema is read from the table's files once; later appends know it from the one before, so that
        their cost does not grow with the number of appends.
        """
        path = self.current_path(name)
        if path is None:
            self.replace(name, df)
            return
        load = uuid.uuid4().hex
        # Readers and file streams skip names that start with an underscore.
        unfinished, finished = f"{path}/_{LOAD_PREFIX}{load}", f"{path}/{LOAD_PREFIX}{load}"
        if path not in self._appended:
            self._appended[path] = self.schema(name)
        rows = align_to(df, self._appended[path])
        rows.write.mode("errorifexists").parquet(unfinished)
        if not self._fs(path).rename(self._Path(unfinished), self._Path(finished)):
            raise OSError(f"cannot rename {unfinished} to {finished}")
        self._appended[path] = rows.schema

    def replace(self, name: str, df: DataFrame) -> None:
        """Write `df` as the new content of the table, schema included."""
        df.write.mode("errorifexists").parquet(self._next_path(name))

    def replace_together(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables at one moment: readers see the new content of all or of none."""
        switch = uuid.uuid4().hex
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self._next_path(name)}-{switch}")
        self._switch(switch)

    def _switch(self, switch: str) -> None:
        path = f"{self.root}/{SWITCHED}/{switch}"
        self._fs(path).create(self._Path(path), False).close()

    def overwrite_partitions(self, name: str, df: DataFrame, partition_cols: str | list[str]) -> None:
        """Replace only the partitions (of `partition_cols`) that `df` holds; read the table with `read_partitions`.

        The new partitions stand beside the old ones, in a folder of their own, and count from when it is complete.
        """
        cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
        df = df.hint("rebalance", *cols)  # few files a partition, several where one is large
        path = self.ensure_version(name)
        written = [st.getPath().getName() for st in self._fs(path).listStatus(self._Path(path))]
        last = max((int(n.split("=")[1].split("-")[0]) for n in written if n.startswith(f"{WRITTEN}=")), default=0)
        df.write.partitionBy(*cols).mode("errorifexists").parquet(f"{path}/{WRITTEN}={last + 1:09d}-{uuid.uuid4().hex}")

    def read_partitions(self, name: str) -> DataFrame:
        """A table written by `overwrite_partitions`: of each partition the rows that were written last."""
        path = self.current_path(name)
        newest: dict[str, str] = {}
        for st in sorted(self._fs(path).listStatus(self._Path(path)), key=lambda st: st.getPath().getName()):
            folder = st.getPath()
            if folder.getName().startswith(f"{WRITTEN}=") and self._fs(path).exists(self._Path(folder, "_SUCCESS")):
                newest |= {p.removeprefix(str(folder.toString())): p for p in self._partitions(folder)}
        if not newest:
            raise FileNotFoundError(f"table {name!r} has no partitions under {self.root}")
        base = str(self._fs(path).makeQualified(self._Path(path)).toString())
        return self.spark.read.option("basePath", base).parquet(*newest.values()).drop(WRITTEN)

    def _partitions(self, folder) -> list[str]:
        """Paths of the innermost partition folders under `folder`, listed level by level."""
        at = str(folder.toString())
        if at not in self._partition_folders:  # a complete folder never changes
            hadoop, fs = self.spark._jvm.org.apache.hadoop.fs, self._fs(at)
            named, found = hadoop.GlobFilter("*=*"), [folder]
            inner = fs.listStatus(folder, named)
            while len(inner):
                found = hadoop.FileUtil.stat2Paths(inner)
                inner = fs.listStatus(found, named)
            self._partition_folders[at] = [str(p.toString()) for p in found]
        return self._partition_folders[at]


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of `schema` by name and in its order (NULL when missing), then df's extra columns."""
    have = set(df.columns)
    known = [f.name for f in schema.fields]
    cols = [
        F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    extra = [F.col(c) for c in df.columns if c not in known]
    return df.select(*cols, *extra)
