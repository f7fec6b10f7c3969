"""Job output management: a working directory and the catalog entries that reference its files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgelake.functions.text import sql_text
from forgelake.sources.storage import (
    absolute_path,
    join_path,
    exists,
    new_scratch_path,
    get_next_build_path,
    write_folder,
    write_text,
)
from forgelake.sources.tables import locate_table, table_path

# Warehouse layers. Each is a namespace in the catalog.
RAW = "raw"
STAGING = "staging"
ANALYTICS = "analytics"


class Workspace:
    """Writes a job's outputs to subdirectories of `work_dir`.

    `work_dir` defaults to a new path under the cluster's shared directory. Each write creates a new
    build of the output, which supersedes the previous build only once it is complete. Existing data
    therefore stays readable during the write, and an interrupted job is always safe to rerun. With
    a `run_id`, each completed output also gets a run marker, and a restart with the same ID skips
    those outputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None = None,
        run_id: str | None = None,
    ):
        if run_id is not None and not re.fullmatch(r"[\w.-]+", run_id):
            raise ValueError(
                f"a run id may hold letters, digits, '_', '.' and '-': {run_id!r}"
            )
        self.spark = spark
        self.root = work_dir or new_scratch_path(spark, "work")
        self.run_id = run_id

    def path(self, *segments: str) -> str:
        """Return a path inside the workspace."""
        return join_path(self.root, *segments)

    def folder(self, subdir: str, name: str) -> str:
        """Return the path of an output's current build."""
        return locate_table(self.spark, self.path(subdir), name)

    def is_finished(self, subdir: str, name: str) -> bool:
        """Return whether an output has already been written under this run ID."""
        return self.run_id is not None and exists(
            self.spark, self._stamp(self.folder(subdir, name))
        )

    def write(
        self, df: DataFrame, subdir: str, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as the new contents of `subdir/name.parquet`, and read it back."""
        if self.is_finished(subdir, name):
            return self.spark.read.schema(df.schema).parquet(self.folder(subdir, name))
        build_dir = get_next_build_path(self.spark, table_path(self.path(subdir), name))
        written_df = write_folder(df, build_dir, partition_by)
        if self.run_id is not None:
            write_text(self.spark, self._stamp(build_dir), "")
        return written_df

    def read(self, subdir: str, name: str) -> DataFrame:
        """Read an output's current build."""
        return self.spark.read.parquet(self.folder(subdir, name))

    def publish_table(
        self, df: DataFrame, namespace: str, name: str, description: str = ""
    ) -> DataFrame:
        """Create or replace the table `namespace.name` from `df`, and return it."""
        self.write(df, namespace, name)
        build_dir = self.folder(namespace, name)
        return self.bind_table(
            build_dir, df.schema.toNullable(), namespace, name, description
        )

    def bind_table(
        self,
        path: str,
        schema: StructType,
        namespace: str,
        name: str,
        description: str = "",
    ) -> DataFrame:
        """Register existing Parquet files as `namespace.name` without copying, and return the table.

        All tables are external, so replacing a catalog entry never deletes data files.
        """
        table = self._qualified(namespace, name)
        self._drop_entry(table)
        location = absolute_path(self.spark, path)
        return self.spark.catalog.createTable(
            table, location, "parquet", schema, description
        )

    def publish_view(
        self, query: str, namespace: str, name: str, description: str = ""
    ) -> DataFrame:
        """Create or replace the view `namespace.name`, and return it."""
        view = self._qualified(namespace, name)
        self._drop_entry(view)
        self.spark.sql(f"CREATE VIEW {view} COMMENT {sql_text(description)} AS {query}")
        return self.spark.table(view)

    def _drop_entry(self, name: str) -> None:
        """Drop a view or external table from the catalog without deleting data files."""
        if self.spark.catalog.tableExists(name):
            table_type = self.spark.catalog.getTable(name).tableType
            if table_type not in ("VIEW", "EXTERNAL"):
                raise ValueError(
                    f"{name} exists and is not an external table; not replacing it"
                )
            self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")

    def _stamp(self, build_dir: str) -> str:
        """Return the run marker's path. It is inside the build, so a newer build invalidates it."""
        return join_path(build_dir, f"_RUN_{self.run_id}")

    def _qualified(self, namespace: str, name: str) -> str:
        """Return the qualified table name, creating the namespace if it does not exist."""
        if not self.spark.catalog.databaseExists(namespace):
            location = sql_text(absolute_path(self.spark, self.path(namespace)))
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {location}"
            )
        return f"{namespace}.{name}"
