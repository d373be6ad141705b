"""The warehouse: Parquet tables in four layers, registered in the session's catalog.

The staging and fact tables grow without bound. They are partitioned by order month, so a report or
a correction touches only the partitions it needs, and bucketed by `order_id`, so a load can look up
its keys across all partitions without shuffling the table.
"""

import hashlib
import math
import random
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.sql import literal, named_columns
from ordermill.operators.keys import prefilter_by_keys, union_all
from ordermill.operators.shares import repartition_by_row_count
from ordermill.schema import (
    BASE_TABLES,
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    LAYERS,
    GEOGRAPHIES,
    PRODUCTS,
    STAGING,
    Dimension,
    Table,
)
from ordermill.session import run_in_parallel
from ordermill.storage import (
    NumberedFolders,
    OwnedFolders,
    exists,
    list_names,
    qualify_path,
    get_size_bytes,
    touch,
)

MONTHLY_TABLES = (STAGING, FACTS)
DEFAULT_BUCKETS = 16

# The partition column of the monthly tables: 202403 for March 2024, or 0 for a null order date.
MONTH_KEY = "month_key"
ORDER_MONTH_EXPR = (
    f"coalesce(year(order_date) * 100 + month(order_date), 0) AS {MONTH_KEY}"
)

# One task reads a bucket across all partitions. Sorting it takes about 10x its size on disk.
BUCKET_BYTES = 128 << 20

# Maximum number of batch rows to look up per bucket, roughly a bucket's capacity.
BUCKET_LINES = 4_000_000

# A write task sorts its rows by month and bucket, using about 500 bytes of memory per row.
WRITE_LINES = 250_000

# Every load adds a file to each bucket of each partition it touches.
_MAX_BUCKETS = 1024

# Spark's bucketed file path: month partition, then task number, write ID and bucket ID.
_DATA_FILE_PATTERN = rf"/{MONTH_KEY}=(-?\d+)/part-\d+-([^/]+)_(\d+)\.[^/]*$"


def estimate_bucket_count(expected_bytes: int) -> int:
    """Estimate the bucket count for a staging table that will grow to the given size."""
    return min(max(math.ceil(expected_bytes / BUCKET_BYTES), 1), _MAX_BUCKETS)


def collect_order_months(df: DataFrame) -> list[int]:
    """Return the sorted distinct order months. Their low cardinality makes them safe to collect."""
    return sorted(
        month for (month,) in df.selectExpr(ORDER_MONTH_EXPR).distinct().collect()
    )


def month_filter_sql(months: Collection[int]) -> str:
    return f"{MONTH_KEY} IN ({', '.join(map(str, months))})" if months else "false"


class Star:
    """Star schema of the sales fact table and its three dimensions. Tables are loaded lazily."""

    def __init__(self, read_table: Callable[[Table], DataFrame]):
        self._read = cache(read_table)

    @property
    def facts(self) -> DataFrame:
        return self._read(FACTS).drop(MONTH_KEY)

    @property
    def customers(self) -> DataFrame:
        return self._read(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self._read(PRODUCTS)

    @property
    def places(self) -> DataFrame:
        return self._read(GEOGRAPHIES)

    def members(self, dimension: Dimension) -> DataFrame:
        return self._read(dimension.table)

    def facts_in(self, months: str) -> DataFrame:
        """Filter the facts by a SQL predicate on `MONTH_KEY`, pruning warehouse partitions."""
        facts_df = self._read(FACTS)
        if MONTH_KEY not in facts_df.columns:
            facts_df = facts_df.selectExpr("*", ORDER_MONTH_EXPR)
        return facts_df.where(months).drop(MONTH_KEY)

    def with_facts(self, facts_df: DataFrame) -> "Star":
        """Return a star schema with the same dimensions and the given fact table."""
        return Star(lambda table: facts_df if table == FACTS else self._read(table))


class Warehouse:
    """Manages the tables under `root`, registered in the catalog as `<prefix><layer>.<table>`.

    For the staging and fact tables, that name is a view that omits the partition column of the
    underlying `<table>_by_month`. `buckets` applies only when the warehouse is first created.

    All state lives in the file system, so a session with an empty catalog can recover every table.
    Replacing a table, or some of its partitions, writes a new version alongside the current one.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.prefix = prefix
        self.buckets = self._recorded("buckets") or buckets
        self._own_versions = OwnedFolders(spark)

    def create(
        self, tables: Mapping[Table, DataFrame | None] | None = None
    ) -> "Warehouse":
        """Create any missing layers and tables, leaving existing ones untouched.

        `tables` maps each table to its initial rows. By default, all base tables start empty.
        """
        tables = dict.fromkeys(BASE_TABLES) if tables is None else tables
        for layer in LAYERS:
            self._create_layer(layer)
        self._record("buckets", self.buckets)
        run_in_parallel(
            self.spark,
            *(partial(self._create_table, *entry) for entry in tables.items()),
        )
        return self

    def sql_name(self, table: Table, suffix: str = "") -> str:
        return f"`{self.prefix}{table.layer}`.`{table.name}{suffix}`"

    def read(self, table: Table, months: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given months. Later writes are not visible."""
        df = self._scan(table)
        return (df if months is None else df.where(month_filter_sql(months))).drop(
            MONTH_KEY
        )

    def star(self) -> Star:
        """Return a snapshot of the fact and dimension tables."""
        tables = {
            table: self._scan(table)
            for table in (FACTS, CUSTOMERS, PRODUCTS, GEOGRAPHIES)
        }
        return Star(tables.__getitem__)

    def by_order(self, table: Table) -> DataFrame:
        """Read a monthly table by bucket, so joining or grouping on `order_id` needs no shuffle.

        Falls back to `read` if a bucket is too large for one task. The result is not guaranteed
        to be a snapshot, so use it before the next write.
        """
        return self._in_buckets(table) if self._buckets_fit(table) else self.read(table)

    def of_same_orders(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Prefilter all partitions to the orders in `batch_df`. The result may contain extra rows.

        Uses a bucketed join only if one task can handle its share of both the table and the batch.
        """
        order_ids_df = batch_df.selectExpr("string(order_id) AS order_id")
        if (
            not self._buckets_fit(table)
            or order_ids_df.count() > self.buckets * BUCKET_LINES
        ):
            return prefilter_by_keys(self.read(table), order_ids_df, ["order_id"])
        stored_df = self._in_buckets(table)
        distinct_ids_df = order_ids_df.distinct().repartition(self.buckets, "order_id")
        matched_df = stored_df.join(distinct_ids_df, "order_id", "left_semi")
        return stored_df.where("order_id IS NULL").unionByName(matched_df)

    def append(self, table: Table, df: DataFrame) -> None:
        if table in MONTHLY_TABLES:
            self._insert(self._stored_name(table), table, df)
        else:
            writer = (
                table.conform(df).write.mode("append").option(*_unique_attempt_option())
            )
            writer.parquet(*self.locations(table))
        self.spark.catalog.refreshTable(self._stored_name(table))

    def replace(
        self, table: Table, df: DataFrame, months: Collection[int] | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`, which may derive from it, and return the stored result.

        If `months` is given, only those partitions are replaced. It must cover every month in `df`.
        """
        self._create_layer(table.layer)
        self._write_version(
            table, df, self._months(table) if months is None else months
        )
        self._register(table)
        return self.read(table)

    def locations(self, table: Table) -> list[str]:
        """Return the directories that hold the table's current data."""
        if not (versions := self._versions(table).locations()):
            raise FileNotFoundError(
                f"{table.name} has not been created under {self.root}"
            )
        if table in MONTHLY_TABLES:
            return [
                _month_partition_path(version, month)
                for month, version in self._months(table).items()
            ]
        return [versions[max(versions)]]

    def superseded(self, table: Table) -> list[str]:
        """Return directories replaced by later versions, safe to delete once no job reads them."""
        paths = self._versions(table).locations().values()
        if table in MONTHLY_TABLES:
            paths = [
                _month_partition_path(version, month)
                for month, version in self._all_months(table)
            ]
        return sorted(set(paths) - set(self.locations(table)))

    def release_superseded(self, table: Table) -> list[str]:
        """Delete a monthly table's `superseded` partitions in versions created by this instance.

        DataFrames that read from them become invalid. Returns the superseded paths written by
        earlier jobs, which are not deleted.
        """
        return [
            path
            for path in self.superseded(table)
            if not self._own_versions.release(path)
        ]

    def data_files(self, table: Table) -> DataFrame:
        """List a monthly table's files (month, `write_id`, `bucket`, `bytes`) without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        month, write_id, bucket = (
            f"regexp_extract(path, r'{_DATA_FILE_PATTERN}', {n})" for n in (1, 2, 3)
        )
        columns = named_columns(
            {MONTH_KEY: f"int({month})"},
            write_id=write_id,
            bucket=bucket,
            bytes="length",
        )
        return reader.load(self.locations(table)).select(*columns)

    def highest_key(self, dimension: Dimension) -> int:
        """Return the surrogate key high-water mark, which also covers deleted members."""
        return self._recorded(dimension.surrogate_key)

    def record_key(self, dimension: Dimension, key: int) -> None:
        self._record(dimension.surrogate_key, key)

    def is_level(self) -> bool:
        """Return whether the dimension and fact tables are known to be in sync with staging."""
        return not self._months(STAGING) or exists(self.spark, self._level_mark())

    def mark_level(self) -> None:
        """Mark the base tables as in sync. Any change to their files invalidates the marker."""
        touch(self.spark, self._level_mark())

    def _level_mark(self) -> str:
        sizes = [
            get_size_bytes(self.spark, self._folder(table)) for table in BASE_TABLES
        ]
        return f"{self.root}/_records/level/{hashlib.sha256(repr(sizes).encode()).hexdigest()}"

    def _record(self, name: str, value: int) -> None:
        touch(self.spark, f"{self.root}/_records/{name}/{value}")

    def _recorded(self, name: str) -> int:
        return max(
            [0, *map(int, list_names(self.spark, f"{self.root}/_records/{name}"))]
        )

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _versions(self, table: Table) -> NumberedFolders:
        return NumberedFolders(self.spark, self._folder(table), table.ddl)

    def _stored_name(self, table: Table) -> str:
        return self.sql_name(table, "_by_month" if table in MONTHLY_TABLES else "")

    def _all_months(self, table: Table) -> list[tuple[int, str]]:
        versions = self._versions(table).locations() if table in MONTHLY_TABLES else {}
        return [
            (int(name.partition("=")[2]), version)
            for version in versions.values()
            for name in list_names(self.spark, version)
            if name.startswith(MONTH_KEY)
        ]

    def _months(self, table: Table) -> dict[int, str]:
        """Map each month to the path of the latest version that contains its partition."""
        return dict(self._all_months(table))

    def _buckets_fit(self, table: Table) -> bool:
        """Check that no bucket exceeds `BUCKET_BYTES`, whether from growth or a skewed order ID."""
        if get_size_bytes(self.spark, self._folder(table)) <= BUCKET_BYTES:
            return True
        bucket_sizes_df = (
            self.data_files(table)
            .groupBy("bucket")
            .agg(*named_columns(bytes="sum(bytes)"))
        )
        return bucket_sizes_df.where(f"bytes > {BUCKET_BYTES}").isEmpty()

    def _in_buckets(self, table: Table) -> DataFrame:
        self.spark.catalog.refreshTable(self._stored_name(table))
        return self.spark.table(self._stored_name(table)).drop(MONTH_KEY)

    def _scan(self, table: Table) -> DataFrame:
        if table not in MONTHLY_TABLES:
            return self._versions(table).read_latest()
        paths_by_version = defaultdict(list)
        ddl = f"{table.ddl}, {MONTH_KEY} int"
        for month, version in self._months(table).items():
            paths_by_version[version].append(_month_partition_path(version, month))
        if not paths_by_version:
            return self.spark.read.schema(ddl).parquet()
        return union_all(
            self.spark.read.schema(ddl).option("basePath", version).parquet(*paths)
            for version, paths in paths_by_version.items()
        )

    def _insert(self, name: str, table: Table, df: DataFrame) -> None:
        """Write one file per month and bucket, or several if it exceeds `WRITE_LINES` rows."""
        bucket_expr = f"pmod(hash(order_id), {self.buckets}) AS bucket"
        output_df = table.conform(df).selectExpr("*", ORDER_MONTH_EXPR, bucket_expr)
        output_df = repartition_by_row_count(
            output_df, (MONTH_KEY, "bucket"), WRITE_LINES
        ).drop("bucket")
        option = " = ".join(map(literal, _unique_attempt_option()))
        df.sparkSession.catalog.refreshTable(name)
        df.sparkSession.sql(
            f"INSERT INTO {name} WITH ({option}) TABLE {{rows}}", rows=output_df
        )

    def _write_version(
        self, table: Table, df: DataFrame, months: Collection[int]
    ) -> None:
        def write_partitions(location: str) -> None:
            self._own_versions.add(location)
            # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
            temp_table_name = self.sql_name(table, f"_{uuid.uuid4().hex}")
            self._declare(temp_table_name, table, location)
            try:
                self._insert(temp_table_name, table, df)
            finally:
                self.spark.sql(f"DROP TABLE {temp_table_name}")
            for month in months:
                touch(self.spark, f"{_month_partition_path(location, month)}/_REPLACED")

        versions = self._versions(table)
        if table in MONTHLY_TABLES:
            versions.fill(versions.last_number() + 1, write_partitions)
        else:
            versions.write_next(table.conform(df))

    def _create_layer(self, layer: str) -> None:
        location = literal(f"{self.root}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{layer}` LOCATION {location}"
        )

    def _create_table(self, table: Table, df: DataFrame | None) -> None:
        versions = self._versions(table)
        if df is None and not versions.locations():
            versions.write(1, None)
            self._own_versions.add(versions.locations()[1])
        elif not versions.locations():
            if table == FACTS:
                max_keys_df = df.agg(
                    *named_columns(
                        {d.name: f"max({d.surrogate_key})" for d in DIMENSIONS}
                    )
                )
                for dimension, key in zip(DIMENSIONS, max_keys_df.first(), strict=True):
                    self.record_key(dimension, key or 0)
            self._write_version(table, df, months=())
        self._register(table)

    def _declare(self, name: str, table: Table, location: str) -> None:
        layout = f"""PARTITIONED BY ({MONTH_KEY} int)
            CLUSTERED BY (order_id) INTO {self.buckets} BUCKETS"""
        self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet
            {layout if table in MONTHLY_TABLES else ""} LOCATION {literal(location)}
            TBLPROPERTIES ('ordermill.root' = {literal(self.root)})""")

    def _register(self, table: Table) -> None:
        """Register the current locations in the catalog. New partitions go to the first version."""
        name = self._stored_name(table)
        versions = list(self._versions(table).locations().values())
        table_path = versions[0] if table in MONTHLY_TABLES else versions[-1]
        if table in MONTHLY_TABLES and any(
            ".parquet" in n for n in list_names(self.spark, table_path)
        ):
            raise ValueError(
                f"{table_path} has files outside any month; create a new warehouse from it"
            )
        if is_new := not self.spark.catalog.tableExists(name):
            self._declare(name, table, table_path)
        else:
            properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
            if properties.get("ordermill.root") != self.root:
                raise ValueError(
                    f"{name} isn't part of the warehouse at {self.root}; set a prefix"
                )
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(table_path)}")
        if table in MONTHLY_TABLES:
            view_query = f"SELECT {', '.join(table.columns)} FROM {name}"
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.sql_name(table)} AS {view_query}"
            )
        partitions = []
        for month, version in self._months(table).items():
            partition = f"PARTITION ({MONTH_KEY} = {month})"
            location = f"LOCATION {literal(_month_partition_path(version, month))}"
            partitions.append(
                (partition, location, version != table_path and not is_new)
            )
        if partitions:
            partition_specs = " ".join(
                f"{partition} {location}" for partition, location, _ in partitions
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
        for partition, location, may_have_moved in partitions:
            if may_have_moved:
                self.spark.sql(f"ALTER TABLE {name} {partition} SET {location}")


def _month_partition_path(version_path: str, month: int) -> str:
    return f"{version_path}/{MONTH_KEY}={month}"


def _unique_attempt_option() -> tuple[str, str]:
    """Return a write option that stops Hadoop from committing a killed append's task files."""
    return "mapreduce.job.application.attempt.id", str(
        random.SystemRandom().randrange(1, 2**31)
    )
