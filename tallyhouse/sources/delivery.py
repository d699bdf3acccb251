"""Read CSV exports from the landing directory that the source systems deliver to.

An export is ``<system>/<name>.csv`` or any number of ``<system>/<name>/*.csv`` part files. Every file is UTF-8, starts
with a header and has one line per row, which lets Spark split a large file across tasks. Gzipped ``.csv.gz`` files are
also supported but are not splittable, so a large compressed export should be delivered as multiple part files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import columns, literal
from tallyhouse.operators.frames import create_local_dataframe, union_by_name
from tallyhouse.sources.exports import Export
from tallyhouse.sources.files import Folder, escape_glob

CSV_GLOB = "*.{csv,csv.gz}"
CSV_FILE_FILTER = {"pathGlobFilter": CSV_GLOB}
# RFC 4180: embedded quotes are doubled, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Fail fast on mismatched headers or rows with the wrong number of fields,
# instead of loading values into the wrong columns.
CSV_READ_OPTIONS = {
    **CSV_FILE_FILTER,
    **CSV_DIALECT,
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

INGESTION_METADATA_COLUMNS = {
    "ingested_at": "When the row was landed.",
    "source_file": "The delivered file that the row came from.",
}


class Delivery:
    """Reader for the CSV exports delivered under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._folder = Folder(spark, root)

    def folder(self, export: Export) -> str:
        """Return the directory for the export's part files."""
        return f"{self.root}/{export.system}/{export.name}"

    def manifest(self, exports: Sequence[Export]) -> DataFrame:
        """Return each expected export's status ('ok', 'empty' or 'missing'), size in bytes and data line count."""
        export_paths = [(export, self._paths(export)) for export in exports]
        expected_df = create_local_dataframe(
            self.spark,
            [
                (export.system, export.name, 0 if paths else None, 0 if paths else None)
                for export, paths in export_paths
            ],
            "source_system STRING, export_name STRING, size_bytes BIGINT, data_lines BIGINT",
        )
        file_stats_dfs = [
            self._measure_files(export, paths)
            for export, paths in export_paths
            if paths
        ]
        return (
            union_by_name([expected_df, *file_stats_dfs])
            .groupBy("source_system", "export_name")
            .agg(
                *columns(
                    "sum(size_bytes) AS size_bytes", "sum(data_lines) AS data_lines"
                )
            )
            .selectExpr(
                "source_system",
                "export_name",
                "CASE WHEN size_bytes > 0 THEN 'ok' WHEN size_bytes = 0 THEN 'empty' ELSE 'missing' END AS status",
                "size_bytes",
                "data_lines",
            )
        )

    def read(self, export: Export) -> DataFrame:
        """Read the export as string columns named by its header, and add ingestion metadata."""
        return _with_ingestion_metadata(
            self.spark.read.options(**CSV_READ_OPTIONS).csv(self._paths(export))
        )

    def stream(self, export: Export, files_per_batch: int | None = None) -> DataFrame:
        """Stream new files from the export's directory as string columns, and add ingestion metadata."""
        reader = self.spark.readStream.schema(export.schema).options(**CSV_READ_OPTIONS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return _with_ingestion_metadata(reader.csv(escape_glob(self.folder(export))))

    def fingerprint(self, exports: Sequence[Export]) -> int | None:
        """Hash the exports' file metadata to detect added, removed or rewritten files without opening them."""
        paths = [path for export in exports for path in self._paths(export)]
        if not paths:
            return None
        files_df = (
            self.spark.read.format("binaryFile").options(**CSV_FILE_FILTER).load(paths)
        )
        return files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    def _paths(self, export: Export) -> list[str]:
        """Return the export's single-file and part-directory paths, omitting those with no delivered files."""
        stem = escape_glob(f"{export.system}/{export.name}")
        patterns_by_path = {
            file: file for file in (f"{stem}.csv", f"{stem}.csv.gz")
        } | {stem: f"{stem}/[!._]{CSV_GLOB}"}
        return [
            f"{escape_glob(self.root)}/{path}"
            for path, pattern in patterns_by_path.items()
            if self._folder.count(pattern)
        ]

    def _measure_files(self, export: Export, paths: list[str]) -> DataFrame:
        """Return each file's size and data line count. Zero-byte files yield no row, so no header is subtracted for them."""
        return (
            self.spark.read.options(**CSV_FILE_FILTER)
            .text(paths)
            .groupBy("_metadata.file_path", "_metadata.file_size")
            .count()
            .selectExpr(
                f"{literal(export.system)} AS source_system",
                f"{literal(export.name)} AS export_name",
                "file_size AS size_bytes",
                "count - 1 AS data_lines",
            )
        )


def _with_ingestion_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "current_timestamp() AS ingested_at", "_metadata.file_path AS source_file"
    )
