"""Streaming jobs that consume the raw feeds and the landing zone."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from solemart.cleansing.export import parse_and_validate_rows
from solemart.cleansing.watchlist import count_by_term, get_top_terms
from solemart.functions.columns import alias_columns
from solemart.market import WATCHLIST_SIZE
from solemart.operators.dedup import prefilter_for_join
from solemart.operators.frames import union_all
from solemart.sources.landing import expand_run_markers
from solemart.sources.listings import get_valid_listings
from solemart.sources.parted_table import PartitionedTable, hash_partition
from solemart.sources.scratch import staged
from solemart.sources.tables import Table
from solemart.streaming.job import NUM_HASH_PARTITIONS, RunningTotalsJob, StreamJob
from solemart.warehouse.loading import ENRICH_STEP, STEPS, load_documents
from solemart.warehouse.store import Warehouse

log = logging.getLogger(__name__)


class LandingLoadJob(StreamJob):
    """Load landed documents as they arrive; see ``LandingZone.stream``.

    Unreadable files and invalid records go to ``quarantine_dir`` and the rest are loaded. Replays
    are idempotent because existing keys are skipped. Shoe enrichment is left to the batch load,
    since attributes come from a term's first record overall, not its first in a micro-batch.
    """

    def __init__(self, documents: DataFrame, warehouse: Warehouse, folder: str):
        super().__init__(documents, folder)
        self.warehouse = warehouse
        self.quarantine_dir = f"{folder}/quarantine"

    def writer(self) -> DataStreamWriter:
        def load_batch(batch_df: DataFrame, batch_id: int) -> None:
            steps = [step for step in STEPS if step != ENRICH_STEP]
            load_documents(
                self.warehouse,
                expand_run_markers(batch_df),
                steps=steps,
                quarantine_dir=self.quarantine_dir,
            )
            log.info("Loaded batch %d into %s", batch_id, self.warehouse.location)

        return self.stream.writeStream.foreachBatch(load_batch)


class WatchlistJob(RunningTotalsJob):
    """Cleanse export rows as they arrive, count sales per term, and publish the watchlist.

    Rejected rows are counted in the same state under an empty term, which no valid sale can have.
    """

    def __init__(self, export_df: DataFrame, folder: str, size: int = WATCHLIST_SIZE):
        term_expr = F.expr("IF(reject_reason IS NULL, search_term, '')")
        counts_df = count_by_term(
            parse_and_validate_rows(export_df).withColumn("search_term", term_expr)
        )
        super().__init__(counts_df, ["search_term"], folder)
        self.size = size
        self.published = Table(
            self.spark, f"{folder}/watchlist", self._current_list().schema
        )

    def after_batch(self, updates_df: DataFrame) -> None:
        self.published.replace(self._current_list())

    def skipped_rows(self) -> int:
        """Return the number of rows rejected so far."""
        rejected_totals = self.totals.read().filter("search_term = ''").first()
        return rejected_totals["sales_count"] if rejected_totals else 0

    def result(self) -> DataFrame:
        """Return each term's totals and whether it is on the published watchlist."""
        watchlist_df = self.published.read().selectExpr(
            "search_term", "true AS on_watchlist"
        )
        return (
            self._terms()
            .join(F.broadcast(watchlist_df), "search_term", "left")
            .fillna({"on_watchlist": False})
        )

    def _terms(self) -> DataFrame:
        return self.totals.read().filter("search_term <> ''")

    def _current_list(self) -> DataFrame:
        return get_top_terms(self._terms(), self.size)


class ListingDedupJob(StreamJob):
    """Deduplicate listings across responses, keeping the earliest record and a response count.

    The state store holds only response IDs, to drop duplicate responses. Listings are far more
    numerous, so each batch is merged into a table instead. Each row stores the ID of the batch
    that last wrote it, so a replayed batch is not double-counted.
    """

    def __init__(
        self,
        responses_df: DataFrame,
        folder: str,
        num_partitions: int = NUM_HASH_PARTITIONS,
    ):
        super().__init__(get_valid_listings(responses_df), folder)
        schema = _aggregate_listings(self.stream).schema.add("batch_id", "long")
        key = ["source_item_id"]
        partition_expr = hash_partition("source_item_id", num_partitions)
        self.listings = PartitionedTable(
            self.spark, f"{folder}/listings", key, schema, partition_expr
        )

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._merge)

    def result(self) -> DataFrame:
        """Return the deduplicated listings as of the last batch."""
        return (
            self.listings.read()
            .select("source_item_id", "earliest.*", "responses_seen", "last_seen_at")
            .drop("position")
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        key = self.listings.key
        incoming_df = _aggregate_listings(batch_df)
        if not self.listings.exists():
            self._write(incoming_df, batch_id)
            return
        replayed_count_sql = f"max(responses_seen) FILTER (WHERE batch_id = {batch_id})"
        merge_exprs = alias_columns(
            earliest="min(earliest)",
            responses_seen=f"coalesce({replayed_count_sql}, sum(responses_seen))",
            last_seen_at="max(last_seen_at)",
        )
        with staged(incoming_df) as incoming_df:
            existing_df = self.listings.read(self.listings.parts_of(incoming_df))
            matched_df = prefilter_for_join(existing_df, incoming_df, key).join(
                incoming_df, key, "left_semi"
            )
            self._write(
                union_all([matched_df, incoming_df]).groupBy(*key).agg(*merge_exprs),
                batch_id,
            )

    def _write(self, listings_df: DataFrame, batch_id: int) -> None:
        self.listings.upsert(
            listings_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        )


def _aggregate_listings(listings_df: DataFrame) -> DataFrame:
    record_sql = (
        "struct(response_id, position, search_term, sold_price, currency, sold_date)"
    )
    return listings_df.groupBy("source_item_id").agg(
        *alias_columns(
            earliest=f"min({record_sql})",
            responses_seen="count(DISTINCT response_id)",
            last_seen_at="max(fetched_at)",
        )
    )
