"""Star schema tables and constraints, and the logic to build, validate and publish them as a unit."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions.dates import date_key, to_day_index
from rentloom.functions.rules import passes_all_rules
from rentloom.operators.concurrency import run_together
from rentloom.operators.constraints import TableConstraints, enforce_constraints
from rentloom.operators.joins import union_all
from rentloom.operators.numbering import with_sequential_id
from rentloom.operators.scratch import materialize
from rentloom.plans import dimensions
from rentloom.plans.facts import (
    FACT_MEASURES,
    FACT_REJECTIONS,
    build_fact_rows,
    unit_rent_columns,
    with_dimension_key,
)
from rentloom.sources.store import Draft, Table, TableStore

FACTS_PER_BUCKET = 2_000_000

StarSchema = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class Dimension:
    """A dimension table with a unique, non-null surrogate key and a unique natural key."""

    table: Table
    key: str
    natural_key: tuple[str, ...]
    required: tuple[str, ...]
    entries: Callable[[DataFrame], DataFrame]
    key_formula: Callable[..., Column] | None = None
    # True for low-cardinality dimensions (categories, dates) that do not grow with the number of listings.
    is_small: bool = False

    @property
    def keys(self) -> TableConstraints:
        """The dimension's constraints."""
        return TableConstraints(
            self.table.name, self.key, (self.natural_key,), self.required
        )

    def with_keys(self, df: DataFrame, offset: int = 0) -> DataFrame:
        """Prepend the surrogate key, using ``key_formula`` if set or else numbering from ``offset + 1`` by natural key."""
        if self.key_formula:
            return df.select(self.key_formula(*self.natural_key).alias(self.key), "*")
        if self.is_small:
            row_number = (
                F.row_number().over(Window.orderBy(*self.natural_key)).cast("bigint")
            )
            return df.select((offset + row_number).alias(self.key), "*")
        return with_sequential_id(df, self.key, self.natural_key, offset)

    def build(self, staged: DataFrame) -> DataFrame:
        """Build the full dimension. Keys are deterministic for the same staged rows."""
        return self.with_keys(self.entries(staged))


# The stored table also keeps ``loaded_at``, which later upserts and retractions rely on.
LISTING = Dimension(
    table=Table("warehouse", "dim_listing"),
    key="listing_key",
    natural_key=("listing_id",),
    required=("listing_id",),
    entries=dimensions.latest_listing_rows,
)
LOCATION = Dimension(
    table=Table("warehouse", "dim_location"),
    key="location_key",
    natural_key=dimensions.LOCATION_KEY,
    required=(),
    entries=dimensions.distinct_locations,
)
PROPERTY = Dimension(
    table=Table("warehouse", "dim_property"),
    key="property_key",
    natural_key=dimensions.PROPERTY_KEY,
    required=(*dimensions.PROPERTY_KEY, "is_auxiliary_listing"),
    entries=dimensions.distinct_properties,
    is_small=True,
)
DATE = Dimension(
    table=Table("warehouse", "dim_date"),
    key="date_key",
    natural_key=("full_date",),
    required=(
        "full_date",
        "year",
        "month",
        "day",
        "quarter",
        "month_name",
        "day_of_week",
    ),
    entries=dimensions.described_load_dates,
    key_formula=date_key,
    is_small=True,
)
DIMENSIONS = (LISTING, LOCATION, PROPERTY, DATE)
DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)

FACT = Table("warehouse", "fact_rental_listing_snapshot", partition_by="date_key")
FACT_KEY = "snapshot_key"
FACT_KEYS = TableConstraints(
    FACT.name, FACT_KEY, parents=tuple(dimension.keys for dimension in DIMENSIONS)
)
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT)


class IncompleteWarehouse(RuntimeError):
    """Raised when the five warehouse tables do not all come from the same build."""


class StarBuilder:
    """Writes drafts of the five star schema tables from staged rows, without publishing them."""

    def __init__(
        self,
        staged: DataFrame,
        store: TableStore,
        facts_per_bucket: int = FACTS_PER_BUCKET,
    ) -> None:
        self._staged = staged
        self._store = store
        self._facts_per_bucket = facts_per_bucket

    def draft_dimensions(self) -> list[Draft]:
        """Write the four dimensions concurrently."""

        def write_drafts(df: DataFrame, dims: Iterable[Dimension]) -> list[Draft]:
            write_tasks = [
                lambda dim=dim: self._store.write_draft(dim.table, dim.build(df))
                for dim in dims
            ]
            return run_together(self._store.spark, write_tasks)

        large_drafts, small_drafts = run_together(
            self._store.spark,
            [
                lambda: write_drafts(self._staged, (LISTING, LOCATION)),
                lambda: write_drafts(self._census, (PROPERTY, DATE)),
            ],
        )
        return [*large_drafts, *small_drafts]

    def draft_fact(self, dimension_drafts: Iterable[Draft]) -> Draft:
        """Write the fact table in a single write, with gap-free surrogate keys starting at 1.

        Each date's rows are hashed into buckets of bounded size. A key is the bucket's offset (the row count of
        all earlier buckets) plus the row number within the bucket. The bucketing shuffle also determines the file
        layout. The hash covers the row's values and its source file, so it is deterministic across task retries
        and spreads identical rows from different files across buckets.
        """
        date_counts = (
            self._census.filter("facts > 0")
            .groupBy(to_day_index("loaded_at"))
            .sum("facts")
            .collect()
        )
        num_buckets = {
            day: math.ceil(count / self._facts_per_bucket) for day, count in date_counts
        }
        row_hash = F.xxhash64("listing_id", "loaded_at", F.input_file_name())
        bucketed = build_fact_rows(self._staged).withColumn(
            "bucket",
            F.pmod(row_hash, _lookup_by_load_date(num_buckets, "int")).cast("int"),
        )

        bucket_sizes = {
            (day, 0): count for day, count in date_counts if num_buckets[day] == 1
        }
        if len(bucket_sizes) < len(date_counts):
            bucket_counts = (
                bucketed.groupBy(to_day_index("loaded_at"), "bucket").count().collect()
            )
            bucket_sizes = {
                (day, bucket): count for day, bucket, count in bucket_counts
            }
        bucket_offsets = {day: [0] * count for day, count in num_buckets.items()}
        for (day, bucket), offset in zip(
            sorted(bucket_sizes),
            accumulate(map(bucket_sizes.get, sorted(bucket_sizes)), initial=0),
        ):
            bucket_offsets[day][bucket] = offset

        row_number = F.row_number().over(
            Window.partitionBy(DATE.key, "bucket").orderBy(LISTING.key, "loaded_at")
        )
        surrogate_key = (
            _lookup_by_load_date(bucket_offsets, "array<bigint>")[F.col("bucket")]
            + row_number
        )
        facts = attach_dimension_keys(
            bucketed, _star_from_drafts(dimension_drafts), "bucket"
        )
        keyed_facts = facts.select(
            surrogate_key.alias(FACT_KEY), *DIMENSION_KEYS, *FACT_MEASURES
        )
        # Ratios compress poorly, so compute them after the shuffles to keep them out of the shuffle data.
        return self._store.write_draft(
            FACT,
            keyed_facts.withColumns(unit_rent_columns("rent_representative")),
            clustered=True,
        )

    @cached_property
    def _census(self) -> DataFrame:
        """Fact counts per property type and load date. Also the source of the two small dimensions."""
        is_fact = passes_all_rules(FACT_REJECTIONS).alias("is_fact")
        flagged = self._staged.select(
            "property_type", F.to_date("loaded_at").alias("loaded_at"), is_fact
        )
        fact_counts = flagged.groupBy("property_type", "loaded_at").agg(
            F.count_if("is_fact").alias("facts")
        )
        return materialize(fact_counts, "census").coalesce(1)


def attach_dimension_keys(
    facts: DataFrame, star: StarSchema, *extra_columns: str
) -> DataFrame:
    """Look up the four dimension keys for the output of ``build_fact_rows``, dropping rows with any unmatched key."""
    # Join the small dimensions first and the widest natural key next, so later shuffles carry less data.
    for dimension in (DATE, PROPERTY, LOCATION, LISTING):
        facts = with_dimension_key(
            facts, star[dimension.table], dimension.natural_key, dimension.key
        )
    has_all_keys = " AND ".join(f"{key} IS NOT NULL" for key in DIMENSION_KEYS)
    return facts.filter(has_all_keys).select(
        *DIMENSION_KEYS, *FACT_MEASURES, *extra_columns
    )


def validate_star(star: StarSchema) -> None:
    """Raise ``ConstraintViolation`` if any unique, not-null or foreign key constraint fails. Scans each table once."""
    enforce_constraints(
        {
            **{dimension.keys: star[dimension.table] for dimension in DIMENSIONS},
            FACT_KEYS: star[FACT],
        }
    )


def publish_star(
    drafts: list[Draft], store: TableStore, run_id: str | None = None
) -> None:
    """Validate the five drafts together and publish them. If validation fails, no table changes."""
    validate_star(_star_from_drafts(drafts))
    store.publish(*drafts, run_id=run_id)


def rebuild_star(staged: DataFrame, store: TableStore) -> StarSchema:
    """Build, validate and publish all five tables, and return the stored tables."""
    builder = StarBuilder(staged, store)
    drafts = builder.draft_dimensions()
    drafts.append(builder.draft_fact(drafts))
    publish_star(drafts, store)
    return drop_dimension_load_times(_star_from_drafts(drafts))


def rebuild_dimension(
    dimension: Dimension, staged: DataFrame, store: TableStore
) -> DataFrame:
    """Build, validate and publish one dimension. Its keys may change, so the fact table must be rebuilt before use."""
    draft = store.write_draft(dimension.table, dimension.build(staged))
    enforce_constraints({dimension.keys: draft.rows})
    store.publish(draft)
    return draft.rows.drop("loaded_at")


def get_star_run_id(store: TableStore) -> str | None:
    """Return the id of the run that published all five tables, or ``None`` if no single run did."""
    run_ids = {store.run_of(table) for table in STAR_TABLES}
    return run_ids.pop() if len(run_ids) == 1 else None


def read_star(store: TableStore) -> StarSchema:
    """Read the published star schema. A catalog swaps tables one at a time, so a mix of builds is rejected here."""
    if get_star_run_id(store) is None:
        raise IncompleteWarehouse(
            "The warehouse tables are not from one build; rebuild the warehouse."
        )
    return drop_dimension_load_times(
        {table: store.read(table) for table in STAR_TABLES}
    )


def drop_dimension_load_times(star: StarSchema) -> StarSchema:
    """Drop ``loaded_at`` from the listing dimension, so that queries see it only on the fact table."""
    return {**star, LISTING.table: star[LISTING.table].drop("loaded_at")}


def profile_keys(star: StarSchema) -> DataFrame:
    """Return each table's row count, distinct key count, key range and number of keys used by the fact table."""

    def select_keys(
        df: DataFrame, table: Table, key: str, row_weight: int, is_used: bool
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"bigint({key}) AS key",
            f"{row_weight} AS rows",
            f"{is_used} AS is_used",
        )

    key_occurrences = [select_keys(star[FACT], FACT, FACT_KEY, 1, True)]
    for dimension in DIMENSIONS:
        key_occurrences.append(
            select_keys(star[dimension.table], dimension.table, dimension.key, 1, False)
        )
        key_occurrences.append(
            select_keys(star[FACT], dimension.table, dimension.key, 0, True)
        )
    key_stats = (
        union_all(key_occurrences)
        .groupBy("table_name", "key")
        .agg(F.sum("rows").alias("rows"), F.bool_or("is_used").alias("is_used"))
        .filter("rows > 0")
    )
    profile = key_stats.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"),
        F.count("key").alias("distinct_keys"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
        F.count_if("is_used").alias("used_keys"),
    )
    table_names = F.explode(F.lit([table.name for table in STAR_TABLES])).alias(
        "table_name"
    )
    all_tables = profile.sparkSession.range(1, numPartitions=1).select(table_names)
    return all_tables.join(profile, "table_name", "left").fillna(
        0, ["row_count", "distinct_keys", "used_keys"]
    )


def _star_from_drafts(drafts: Iterable[Draft]) -> StarSchema:
    return {draft.table: draft.rows for draft in drafts}


def _lookup_by_load_date(values_by_day: Mapping[int, object], data_type: str) -> Column:
    """Look up the value for a row's load date in a literal array with one element per day of the date range."""
    first_day = min(values_by_day, default=0)
    last_day = max(values_by_day, default=0)
    lookup_json = F.lit(
        json.dumps([values_by_day.get(day) for day in range(first_day, last_day + 1)])
    )
    return F.get(
        F.from_json(lookup_json, f"array<{data_type}>"),
        to_day_index("loaded_at") - first_day,
    )
