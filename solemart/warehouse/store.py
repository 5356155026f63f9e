"""The five warehouse tables, with their keys and defaults."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from solemart.functions.dates import utc_date, utc_or_now
from solemart.market import HOME_CURRENCY, HOME_GEO, LISTING_SOURCE, TRIAL_RUN_TIME
from solemart.operators.dedup import find_new_rows
from solemart.operators.frames import empty_frame, run_concurrently, union_all
from solemart.operators.sizes import fits_broadcast
from solemart.schemas import FIRST_EXPORTS, WAREHOUSE_TABLES
from solemart.sources.dataset import table_paths
from solemart.sources.scratch import new_scratch_path
from solemart.sources.tables import Table


@dataclass(frozen=True)
class TableKeys:
    """A table's surrogate key, natural key and default values for missing columns.

    ``ordered`` assigns increasing surrogate keys in arrival order, at the cost of a sort.
    """

    surrogate: str
    natural: tuple[str, ...]
    defaults: Mapping[str, object] = field(default_factory=dict)
    ordered: bool = False


TABLE_KEYS = {
    "dim_shoes": TableKeys("shoe_key", natural=("search_term",), ordered=True),
    "dim_drops": TableKeys(
        "drop_key",
        natural=("shoe_key", "release_date"),
        defaults={"release_type": "general", "region": HOME_GEO},
    ),
    "fact_sales": TableKeys(
        "sale_key",
        natural=("source_item_id",),
        defaults={"source": LISTING_SOURCE, "currency": HOME_CURRENCY},
        ordered=True,
    ),
    "fact_social_posts": TableKeys(
        "post_key",
        natural=("source_post_id",),
        defaults={"score": 0, "num_comments": 0},
    ),
    "fact_search_interest": TableKeys(
        "interest_key",
        natural=("shoe_key", "point_date", "geo"),
        defaults={"geo": HOME_GEO},
    ),
}

# Tables with a foreign key to dim_shoes, keyed by the name of their per-shoe count column.
SHOE_CHILD_TABLES = {
    "release_count": "dim_drops",
    "sale_count": "fact_sales",
    "post_count": "fact_social_posts",
    "interest_count": "fact_search_interest",
}

_HIGHEST_KEYS = "highest_keys"


class Warehouse:
    """A handle to the warehouse at a location. All state lives in storage, not in this object.

    In addition to the five ``tables``, ``first_exports`` retains the data that incremental loads
    need from completed runs, and ``unreadable_dir`` lists the landed files that could not be read.
    ``clock`` is the load timestamp for new rows and defaults to the time of each insert.
    """

    def __init__(
        self, spark: SparkSession, location: str, clock: datetime | None = None
    ):
        self.spark = spark
        self.location = location
        self.clock = clock
        date_cols = {
            "fact_sales": F.col("sold_date"),
            "fact_social_posts": utc_date("created_utc"),
            "fact_search_interest": F.col("point_date"),
        }
        self.tables = {
            name: Table(
                spark, f"{location}/{name}", schema, date_cols.get(name), ["shoe_key"]
            )
            for name, schema in WAREHOUSE_TABLES.items()
        }
        self.first_exports = Table(spark, f"{location}/first_exports", FIRST_EXPORTS)
        self.unreadable_dir = f"{location}/unreadable_files"

    @classmethod
    def copy_of(
        cls,
        spark: SparkSession,
        data_dir: str,
        location: str,
        clock: datetime | None = None,
    ) -> "Warehouse":
        """Create a warehouse as a shallow clone of a dataset's five tables.

        The clone references the dataset's files and writes only its own changes to ``location``,
        so cloning copies no data and the dataset is never modified.
        """
        clone = cls(spark, location, clock)
        for name, table in clone.tables.items():
            table.start_from(table_paths(spark, data_dir, name))
        return clone

    def reset(self) -> None:
        """Truncate all five tables, ``dim_shoes`` last so that no fact is ever orphaned.

        The fact tables are partitioned by month from then on.
        """

        def truncate(table: Table) -> None:
            table.replace(empty_frame(self.spark, table.schema), monthly=True)

        if self.first_exports.exists():
            truncate(self.first_exports)
        child_truncations = {
            name: partial(truncate, self.tables[name])
            for name in SHOE_CHILD_TABLES.values()
        }
        run_concurrently(self.spark, child_truncations)
        truncate(self.tables["dim_shoes"])

    def keep_by_month(self) -> None:
        """Rewrite unpartitioned fact tables with monthly partitions, which later loads preserve."""
        rewrites = {
            name: partial(table.replace, table.read(), monthly=True)
            for name, table in self.tables.items()
            if table.day is not None and not table.is_monthly()
        }
        run_concurrently(self.spark, rewrites)

    def read(self, name: str) -> DataFrame:
        """Return the current snapshot of a table."""
        return self.tables[name].read()

    def publish_views(self) -> None:
        """Register each table's current snapshot as a temp view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def insert_new(
        self, name: str, df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Append the first row for each new natural key and return the inserted rows.

        Existing rows are never overwritten, so the insert is idempotent. Surrogate keys have
        gaps, which lets each task assign them without knowing the other partitions' row counts.
        """
        keys, table = TABLE_KEYS[name], self.tables[name]
        # Start above this key's maximum in every table, so a new shoe never matches orphaned facts.
        tables_with_key = [
            other
            for other in TABLE_KEYS
            if keys.surrogate in WAREHOUSE_TABLES[other].names
        ]
        max_keys = self._highest_keys(tables_with_key)
        next_key = max(table_max[keys.surrogate] for table_max in max_keys.values()) + 1

        new_df = find_new_rows(df, self._stored_near(name, df), keys.natural, order_by)
        new_df = (
            new_df.orderBy(*order_by)
            if keys.ordered
            else new_df.sortWithinPartitions(*keys.natural)
        )
        new_df = new_df.withColumn(
            keys.surrogate, F.monotonically_increasing_id() + next_key
        )
        observation = Observation()
        prev_max_keys = max_keys[name].items()
        max_exprs = (
            F.greatest(F.max(key), F.lit(value)).alias(key)
            for key, value in prev_max_keys
        )
        written_df = table.append(
            self._conform(name, new_df).observe(observation, *max_exprs)
        )
        table.leave_note(
            _HIGHEST_KEYS,
            observation.get if written_df.inputFiles() else max_keys[name],
        )
        return written_df

    def update(self, name: str, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` into the table, matching on the surrogate key.

        This rewrites the whole table, so it is intended for dimension tables.
        """
        table = self.tables[name]
        existing_df = table.read()
        max_keys = table.note(_HIGHEST_KEYS)
        unchanged_df = existing_df.join(
            updates_df, TABLE_KEYS[name].surrogate, "left_anti"
        )
        table.replace(unchanged_df.unionByName(updates_df.select(*existing_df.columns)))
        if max_keys:
            table.leave_note(_HIGHEST_KEYS, max_keys)

    def _highest_keys(self, names: Sequence[str]) -> dict[str, dict[str, int]]:
        """Return each table's max surrogate and shoe key (at least 0), scanning if not cached."""
        max_keys = {name: self.tables[name].note(_HIGHEST_KEYS) for name in names}
        if uncached_tables := [name for name in names if max_keys[name] is None]:
            max_keys_df = union_all(
                self.read(name).selectExpr(
                    f"'{name}' AS name",
                    f"max({TABLE_KEYS[name].surrogate}) own",
                    "max(shoe_key) shoe",
                )
                for name in uncached_tables
            )
            scanned_keys = {name: keys for name, *keys in max_keys_df.collect()}
            for name in uncached_tables:
                max_surrogate, max_shoe_key = (
                    max(key or 0, 0) for key in scanned_keys.get(name, (0, 0))
                )
                max_keys[name] = {
                    TABLE_KEYS[name].surrogate: max_surrogate,
                    "shoe_key": max_shoe_key,
                }
                self.tables[name].leave_note(_HIGHEST_KEYS, max_keys[name])
        return max_keys

    def _stored_near(self, name: str, df: DataFrame) -> DataFrame:
        """Read rows to deduplicate against, pruning large date-keyed tables to ``df``'s range."""
        existing_df = self.read(name)
        if "point_date" not in TABLE_KEYS[name].natural or fits_broadcast(existing_df):
            return existing_df
        date_range = df.selectExpr(
            "string(min(point_date))", "string(max(point_date))"
        ).first()
        if date_range[0] is None:
            return existing_df.limit(0)
        return self.tables[name].read_between(*map(date.fromisoformat, date_range))

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        """Cast to the table schema, filling missing columns with defaults, load time or null."""
        schema = WAREHOUSE_TABLES[name]
        now = utc_or_now(self.clock)
        defaults = {**TABLE_KEYS[name].defaults, "created_at": now, "ingested_at": now}
        missing_cols = sorted(set(schema.names) - set(df.columns))
        casts = (
            f"cast({column.name} AS {column.dataType.simpleString()})"
            for column in schema
        )
        filled_df = df.withColumns(
            {column: F.lit(defaults.get(column)) for column in missing_cols}
        )
        return filled_df.selectExpr(*casts)


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Clone a dataset's warehouse into scratch space, with a fixed load timestamp."""
    return Warehouse.copy_of(
        spark, data_dir, new_scratch_path(spark, "warehouse"), TRIAL_RUN_TIME
    )
