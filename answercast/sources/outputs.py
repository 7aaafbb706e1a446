"""Output directory management for a single run."""

import logging
import posixpath
import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from answercast.sources import files
from answercast.sources.csv_files import write_csv
from answercast.sources.inputs import ProvenanceMismatchError
from answercast.sources.provenance import Provenance
from answercast.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

PROVENANCE_FILE = "_provenance.json"
SCHEMA_FILE = "_schema.json"
# Subdirectory for mutable tables that later runs update.
STORED_TABLES_DIR = "tables"


class Outputs:
    """Writes each output once, atomically, without overwriting existing data.

    Each output is built by a callback that is skipped if the output already exists, so rerunning
    a job with the same directory resumes it. If `provenance` is given, an existing output built from
    different inputs or settings raises `ProvenanceMismatchError`. If `folder` is omitted, outputs
    go to a scratch directory that is deleted when the scratch scope or the application ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        provenance: Provenance | None = None,
    ):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "run")
        self._provenance = provenance if folder else None

    def path(self, name: str) -> str:
        """Return the path of the named output, whether or not it exists yet."""
        return posixpath.join(self.folder, name)

    def publish(
        self,
        name: str,
        write: Callable[[str], None],
        options: Mapping[str, object] | None = None,
    ) -> str:
        """Call `write` on a staging directory and commit it, unless the output exists. Return the output path.

        `options` holds any parameters the output depends on besides the run's inputs and settings.
        """
        path = self.path(name)
        if files.exists(self.spark, path):
            if self._provenance:
                if (
                    saved_record := files.read_json(
                        self.spark, posixpath.join(path, PROVENANCE_FILE)
                    )
                ) is None:
                    raise ProvenanceMismatchError(
                        f"{path} exists, but does not say what it was made from"
                    )
                self._provenance.check(path, saved_record, options or {})
            logger.info("Keeping %s, which is already finished", path)
            return path
        start_time = time.monotonic()
        with files.publishing(self.spark, path) as staging_dir:
            write(staging_dir)
            if self._provenance:
                record = self._provenance.describe(options or {})
                files.write_json(
                    self.spark, posixpath.join(staging_dir, PROVENANCE_FILE), record
                )
        logger.info("Wrote %s in %.1f s", path, time.monotonic() - start_time)
        return path

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""

        def write(path: str) -> None:
            df = build()
            df.write.partitionBy(*partition_by).parquet(path)
            # Storing the schema avoids a schema inference job and keeps empty partitioned tables readable.
            files.write_json(
                self.spark, posixpath.join(path, SCHEMA_FILE), df.schema.jsonValue()
            )

        return self._read_table(self.publish(name, write, options))

    def csv(
        self, name: str, build: Callable[[], DataFrame], compressed: bool = False
    ) -> str:
        """Write a table to the CSV directory `<name>.csv`, gzipped if `compressed`, and return its path."""
        return self.publish(
            f"{name}.csv", lambda path: write_csv(build(), path, compressed)
        )

    def export_tables(self) -> None:
        """Export a CSV copy alongside each committed Parquet table in the output directory and its stage subdirectories."""
        for subdir_glob in ("", "[!_.]*/"):
            for schema_file in files.find_in_subfolders(
                self.spark, self.folder, subdir_glob + SCHEMA_FILE
            ):
                parent_dir, name = posixpath.split(
                    table_path := posixpath.dirname(schema_file)
                )
                if not (
                    subdir_glob and posixpath.basename(parent_dir) == STORED_TABLES_DIR
                ):
                    Outputs(self.spark, parent_dir).csv(
                        name, partial(self._read_table, table_path)
                    )

    def _read_table(self, path: str) -> DataFrame:
        schema = StructType.fromJson(
            files.read_json(self.spark, posixpath.join(path, SCHEMA_FILE))
        )
        return self.spark.read.schema(schema).parquet(path)
