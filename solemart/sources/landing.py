"""The landing zone, which stores JSON envelopes of records between ingestion and loading.

Envelopes are stored in three forms, all of which are read as *documents*:

* standalone files, ``SOURCE_slug_stamp.json``, with one envelope each, from external fetchers;
* an archive, which is a Parquet table with the ``file_name`` and ``body`` of such files;
* runs written by this library, ``_runs/SOURCE/number-stamp/[slug=slug/]``, with one envelope of
  bounded size per line, so that batches of any size can be written and read in parallel.

Standalone and archived files sort first, by name, followed by runs in creation order.
A file stream processes each file only once, so it discovers runs through markers in ``_finished/``.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from solemart.functions.columns import alias_columns
from solemart.functions.text import decode_uri_path, null_if_empty, slugify
from solemart.market import SOURCES
from solemart.schemas import RAW_INPUTS
from solemart.sources import filesystem
from solemart.sources.tables import VersionedFolders

_FILE_NAME_PATTERN = rf"(?s)^({'|'.join(SOURCES)})_.*\.json\z"

_MAX_FOLDER_NAME_LENGTH = 200

# Sentinel ``run`` value for a streamed marker row, whose body is the path of a completed run.
_RUN_MARKER = -1

# Write explicit nulls, and ISO timestamps in UTC with microsecond precision.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class LandingZone:
    """A landing folder with an optional archive of previously landed files."""

    def __init__(self, spark: SparkSession, folder: str, archive: str | None = None):
        self.spark = spark
        self.folder = folder
        self.archive = archive
        self._notices = f"{folder}/_finished"

    def land(
        self,
        source: str,
        envelopes: DataFrame,
        run_time: datetime,
        *,
        folder_per_slug: bool = False,
    ) -> None:
        """Write the output of ``wrap_records`` as a new run without modifying existing files.

        ``folder_per_slug`` partitions the output by slug and suits a small number of terms. By
        default terms share files, which avoids the small files problem with millions of terms.
        """
        partition_columns = (
            {"slug": _safe_folder_name(slugify("search_term"))}
            if folder_per_slug
            else {}
        )
        output_df = envelopes.select(
            *alias_columns(
                source=F.lit(source),
                search_term="search_term",
                ingested_at=F.lit(run_time),
                record_count="array_size(records)",
                records="records",
                feed_ids="feed_ids",
                **partition_columns,
            )
        )
        sorted_df = output_df.sortWithinPartitions(
            *partition_columns, "search_term", F.get("feed_ids", 0)
        )
        writer = (
            sorted_df.write.format("json")
            .partitionBy(*partition_columns)
            .options(**_JSON_OPTIONS)
        )
        self._runs(source).write(writer, f"{run_time:%Y%m%dT%H%M%SZ}")
        self._post_notices(source)

    def runs(self) -> list[str]:
        """Return the fully qualified paths of completed runs, excluding partial writes."""
        return [path for source in SOURCES for path in self._runs(source).finished()]

    def documents(self, run_paths: Sequence[str] | None = None) -> DataFrame:
        """Read all documents as ``source``, ``file_name``, ``run`` and ``body``.

        ``source`` is null for unrecognized files. ``run_paths`` limits which runs are read.
        """
        landing_paths = (
            [self.folder] if filesystem.exists(self.spark, self.folder) else []
        )
        files = self._files(lambda: self.spark.read, landing_paths, self.archive)
        return _union_run_documents(
            files, self.runs() if run_paths is None else run_paths
        )

    def stream(self, options: Mapping[str, str]) -> DataFrame:
        """Read the documents as a stream, using the given file source options.

        Each completed run is a single marker row, expanded per batch by ``expand_run_markers``.
        """
        filesystem.make_folder(self.spark, self._notices)
        for source in SOURCES:
            self._post_notices(source)

        def create_reader() -> DataStreamReader:
            return self.spark.readStream.options(**options)

        files = self._files(
            create_reader,
            self.folder,
            self.archive and filesystem.to_literal_glob(self.archive),
        )
        markers = (
            create_reader()
            .text(self._notices)
            .selectExpr(f"{_RUN_MARKER} AS run", "value AS body")
        )
        return files.unionByName(markers, allowMissingColumns=True)

    def _files(
        self,
        create_reader: Callable[[], DataFrameReader | DataStreamReader],
        landing_paths: str | list[str],
        archive: str | None,
    ) -> DataFrame:
        raw_df = create_reader().text(landing_paths, wholetext=True)
        files = raw_df.select(
            *alias_columns(
                file_name=decode_uri_path("_metadata.file_name"), body="value"
            )
        )
        if archive:
            archived_df = (
                create_reader().schema(RAW_INPUTS["landing_files"]).parquet(archive)
            )
            files = files.unionByName(archived_df)
        return files_to_documents(files)

    def _post_notices(self, source: str) -> None:
        """Write missing markers for completed runs, including any an interrupted job missed."""
        existing_markers = set(filesystem.list_folder(self.spark, self._notices))
        for path in self._runs(source).finished():
            if (name := f"{source}-{path.rpartition('/')[2]}") not in existing_markers:
                filesystem.write_marker_file(
                    self.spark, f"{self._notices}/{name}", path
                )

    def _runs(self, source: str) -> VersionedFolders:
        location = filesystem.qualify_path(self.spark, f"{self.folder}/_runs/{source}")
        return VersionedFolders(self.spark, location)


def expand_run_markers(batch_df: DataFrame) -> DataFrame:
    """Replace each marker in a ``LandingZone.stream`` micro-batch with its run's documents."""
    is_marker = F.col("run") == _RUN_MARKER
    run_paths = [
        row["body"] for row in batch_df.filter(is_marker).select("body").collect()
    ]
    return _union_run_documents(batch_df.filter(~is_marker), run_paths)


def files_to_documents(files: DataFrame) -> DataFrame:
    """Convert ``file_name`` and ``body`` rows to documents, deriving the source from the name."""
    source = null_if_empty(F.regexp_extract("file_name", _FILE_NAME_PATTERN, 1))
    return files.select(
        *alias_columns(source=source, file_name="file_name", run="0", body="body")
    )


def _safe_folder_name(slug: Column) -> Column:
    """Return the slug, truncated and suffixed with its hash if too long for a folder name."""
    truncated = F.concat_ws(
        "_", slug.substr(1, _MAX_FOLDER_NAME_LENGTH - 33), F.md5(slug)
    )
    return F.when(F.length(slug) > _MAX_FOLDER_NAME_LENGTH, truncated).otherwise(slug)


def _union_run_documents(files: DataFrame, run_paths: Sequence[str]) -> DataFrame:
    if not run_paths:
        return files
    lines = files.sparkSession.read.text(list(run_paths), recursiveFileLookup=True)
    return files.unionByName(_parse_run_documents(lines))


def _parse_run_documents(lines: DataFrame) -> DataFrame:
    path_expr = "substring_index(_metadata.file_path, '/_runs/', -1)"
    return lines.selectExpr(
        f"substring_index({path_expr}, '/', 1) AS source",
        f"{path_expr} AS file_name",
        f"int(regexp_extract({path_expr}, '/([0-9]+)-')) AS run",
        "value AS body",
    )
