"""The three transforms that build the stored star schema, one per layer."""

from __future__ import annotations

import logging
from collections import ChainMap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from touchline.model import crosswalks, integrity, star
from touchline.model.dimensions import log_confederation_id_violations
from touchline.model.draft import Draft
from touchline.model.inputs import (
    CSV_INPUTS,
    MANUAL_AWARDS,
    RawTables,
    manual_awards_table_name,
)
from touchline.model.layers import WRITERS
from touchline.model.settings import ModelSettings, load_settings
from touchline.model.stored import SETTINGS_METADATA_KEY
from touchline.model.vocabulary import CURRENT, HISTORY
from touchline.operators.aggregates import count_by, count_table_rows
from touchline.operators.filters import any_null
from touchline.operators.merges import union_by_name, union_with_tag
from touchline.operators.projections import with_constants
from touchline.session import ActionPool
from touchline.sources.raw import InputFolder
from touchline.sources.store import Snapshot, TableFiles
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ALL_SOURCES = "all"
EVENT_TYPE_COUNTS = "event_type_counts"


def load_raw_layer(
    source: InputFolder, warehouse: Warehouse, settings: ModelSettings
) -> RawTables:
    """Return the input tables combined with the landed tables that the model reads.

    Files are landed by batch or streaming ingestion. If both stores have a table, the store with
    the most recent commit takes precedence.
    """
    snapshots = [store.snapshot() for store in (warehouse.streamed_raw, warehouse.raw)]
    snapshots.sort(
        key=lambda snapshot: snapshot.store.manifest(snapshot.version).modified()
    )
    edition_awards_table = manual_awards_table_name(settings.current_edition)
    tables = {}
    for snapshot in snapshots:
        if (
            MANUAL_AWARDS.name in snapshot.tables
            and snapshot.store is warehouse.streamed_raw
        ):
            tables.pop(edition_awards_table, None)
        table_names = {
            edition_awards_table,
            *(table.name for table in CSV_INPUTS),
        } & snapshot.tables.keys()
        tables |= {name: snapshot.read(name) for name in table_names}
    return ChainMap(tables, source)


def stage_layer(
    layer: int, raw: RawTables, base: Snapshot, settings: ModelSettings
) -> dict[str, TableFiles]:
    """Write and validate one layer on top of ``base``, without committing it."""
    base.require(star.table_names(*range(layer)), "Build the earlier layers first.")
    with ActionPool(base.store.spark) as pool:
        draft = Draft(base, pool)
        WRITERS[layer](draft, raw, settings)
        if layer == star.CORE:
            log_confederation_id_violations(raw)
        return draft.validated_files()


def publish_layer(
    layer: int, raw: RawTables, warehouse: Warehouse, settings: ModelSettings
) -> Snapshot:
    """Atomically replace one layer of the published model. A failure leaves the model unchanged.

    Downstream layers are retained unless a key they may reference has been removed or reassigned.
    In that case they are unpublished until rebuilt, since they would return incorrect results.
    """
    base = warehouse.model.snapshot()
    staged = stage_layer(layer, raw, base, settings)
    downstream = [name for name in base.tables if star.TABLES[name].layer > layer]
    parent_tables = {
        parent for name in downstream for parent in star.TABLES[name].parents.values()
    }
    metadata = {SETTINGS_METADATA_KEY: settings.to_json()}
    if all(
        integrity.keys_survive(
            name, base.read(name), warehouse.model.open(staged[name])
        )
        for name in parent_tables & staged.keys()
    ):
        return base.commit(staged, metadata)
    log.warning(
        "Keys have changed, so these tables must be rebuilt: %s", ", ".join(downstream)
    )
    return base.commit(staged, metadata, withdraw=downstream)


def build_core_star(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the shared dimensions, matches and goals, and count the stored rows by source."""
    model = _build_layer(star.CORE, spark, input_dir, warehouse_dir).model.snapshot()

    is_unresolved = any_null(["home_team_key", "away_team_key"])
    fact_counts = {
        "fact_matches": _count_by_source(
            model.read("fact_matches"), unresolved=is_unresolved
        ),
        "fact_goals": _count_by_source(model.read("fact_goals")),
    }
    other_tables = {
        name: model.read(name)
        for name in star.table_names(star.CORE)
        if name not in fact_counts
    }
    totals = with_constants(count_table_rows(other_tables), {"source_tag": ALL_SOURCES})
    return union_by_name([union_with_tag(fact_counts, "table_name"), totals])


def build_current_deep_dive(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the current edition's detail tables, and count their rows, matches and teams.

    Also registers the ``team_lookup`` temp view and writes the ``event_type_counts`` report.
    """
    warehouse = _build_layer(star.DEEP_DIVE, spark, input_dir, warehouse_dir)
    raw = InputFolder(spark, input_dir)
    model = warehouse.model.snapshot()
    lookup = crosswalks.team_lookup(
        raw, model.read("team_name_overrides"), model.read("dim_team")
    )
    lookup.createOrReplaceTempView(crosswalks.TEAM_LOOKUP_VIEW)
    event_counts = count_by(model.read("fact_events"), "event_type")
    warehouse.reports.replace({EVENT_TYPE_COUNTS: event_counts})
    log.info(
        "Wrote the report %s under %s", EVENT_TYPE_COUNTS, warehouse.reports.root.path
    )

    counts = {
        name: _compute_coverage(model.read(name))
        for name in star.table_names(star.DEEP_DIVE)
    }
    return union_with_tag(counts, "table_name")


def build_awards_bookings(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the award and card facts, and count the stored rows by source and card type."""
    layer = star.AWARDS_AND_BOOKINGS
    model = _build_layer(layer, spark, input_dir, warehouse_dir).model.snapshot()
    facts = union_with_tag(
        {name: model.read(name) for name in star.table_names(layer)}, "table_name"
    )
    return count_by(facts, ["table_name", "source_tag", "card_type"])


def open_warehouse(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Open the given warehouse, or create one with a complete model if none is given."""
    if warehouse_dir is None:
        return _build_layer(max(star.LAYERS), spark, input_dir, None)
    return Warehouse(spark, warehouse_dir)


def _build_layer(
    layer: int, spark: SparkSession, input_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Publish a layer. Upstream layers are built for a new warehouse and must exist otherwise."""
    warehouse = Warehouse(spark, warehouse_dir)
    settings = load_settings(spark, input_dir)
    raw = load_raw_layer(InputFolder(spark, input_dir), warehouse, settings)
    first_layer = star.CORE if warehouse_dir is None else layer
    for current_layer in range(first_layer, layer + 1):
        publish_layer(current_layer, raw, warehouse, settings)
    return warehouse


def _count_by_source(fact: DataFrame, **conditions: Column) -> DataFrame:
    """Count all rows and rows meeting each condition, per source and overall, including zeros."""
    source_filters = {tag: col("source_tag") == tag for tag in (HISTORY, CURRENT)}
    count_structs = (
        struct(
            lit(tag).alias("source_tag"),
            count_if(in_source).alias("row_count"),
            *(
                count_if(in_source & condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        for tag, in_source in {ALL_SOURCES: lit(True), **source_filters}.items()
    )
    return fact.agg(array(*count_structs).alias("rows")).select(inline("rows"))


def _compute_coverage(df: DataFrame) -> DataFrame:
    """Count a table's rows, plus its distinct matches and teams if it has those key columns."""
    distinct_counts = (
        (count_distinct(key) if key in df.columns else lit(None).cast("bigint")).alias(
            name
        )
        for name, key in (("match_count", "match_key"), ("team_count", "team_key"))
    )
    return df.agg(count("*").alias("row_count"), *distinct_counts)
