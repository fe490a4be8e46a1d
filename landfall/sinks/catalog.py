"""Register tables in the Spark catalog so they can be queried by name with plain SQL."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import replace
from itertools import batched

from pyspark.sql import SparkSession

from landfall.errors import ConfigError
from landfall.functions.columns import quote_identifier
from landfall.sinks.delta import DeltaTable
from landfall.sinks.folders import (
    HIVE_DEFAULT_PARTITION,
    WRITE_ID_COLUMN,
    parse_partition_path,
)
from landfall.sinks.snapshot import Snapshot
from landfall.sinks.table import Table
from landfall.storage import HadoopStore

CONFIGURED_NAME_PROPERTY = "landfall.configured_name"
_FILES_PROPERTY = "landfall.files"
_VERSION_PROPERTY = "landfall.version"

_PARTITIONS_PER_STATEMENT = 500


def sanitize_identifier(name: str) -> str:
    """Lowercase a name and replace special characters with underscores, so every catalog accepts it."""
    return re.sub(r"[^a-z0-9_]", "_", name.lower())


def register_table(table: Table, database: str, name: str) -> str:
    """Register the table's latest version as ``database.name`` and return its qualified SQL name.

    The data directories are added as partitions of an external table, so queries can prune partitions
    without listing files. The registered name is a view that selects only committed directories, and
    replacing it switches readers to a new version atomically. Partitions absent from the new version are
    then dropped from the catalog, but their files are not deleted. The configured ``name`` is stored as a
    view property, and a table or view without that property is never replaced. Call this after every
    commit; it is a no-op if nothing has changed.
    """
    spark = table.spark
    snapshot = table.snapshot()
    data_path = table.data_path
    schema_name = quote_identifier(sanitize_identifier(database))
    view_name = f"{schema_name}.{quote_identifier(sanitize_identifier(name))}"
    created_at = table.snapshot(1).committed_at
    table_signature = (
        f"{table.path} {created_at} {snapshot.schema.json()} {snapshot.partition_by}"
    )
    suffix = hashlib.sha256(table_signature.encode()).hexdigest()[:12]
    files_table = f"{schema_name}.{quote_identifier(f'{sanitize_identifier(name)}__files_{suffix}')}"
    new_properties = {
        CONFIGURED_NAME_PROPERTY: name,
        _FILES_PROPERTY: files_table,
        _VERSION_PROPERTY: str(snapshot.version),
    }

    current_properties = get_table_properties(spark, view_name)
    if (
        CONFIGURED_NAME_PROPERTY not in current_properties
        and spark.catalog.tableExists(view_name)
    ):
        raise ConfigError(
            f"{view_name} is taken by a table or view that was not registered from here"
        )
    if current_properties.get(CONFIGURED_NAME_PROPERTY, name) != name:
        raise ConfigError(
            f"{view_name} already stands for the table {current_properties[CONFIGURED_NAME_PROPERTY]}"
        )
    if current_properties.get(_FILES_PROPERTY) == files_table:
        if int(current_properties[_VERSION_PROPERTY]) >= snapshot.version:
            return view_name
        registered_dirs = set(
            table.snapshot(int(current_properties[_VERSION_PROPERTY])).directories
        )
    else:
        registered_dirs = set()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema_name}")
        HadoopStore(spark, table.path).make_folder(data_path)
        spark.sql(_create_files_table_sql(files_table, data_path, snapshot))
    snapshot_dirs = set(snapshot.directories)
    added_paths, removed_paths = (
        set(table.leaves(replace(snapshot, directories=tuple(changed_dirs))))
        for changed_dirs in (
            snapshot_dirs - registered_dirs,
            registered_dirs - snapshot_dirs,
        )
    )
    for batch in batched(
        sorted(added_paths - removed_paths), _PARTITIONS_PER_STATEMENT
    ):
        locations = (
            f"{_partition_spec_sql(path, snapshot)} LOCATION {_quote_literal(f'{data_path}/{path}')}"
            for path in batch
        )
        spark.sql(f"ALTER TABLE {files_table} ADD IF NOT EXISTS {' '.join(locations)}")
    properties_sql = ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in new_properties.items()
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} TBLPROPERTIES ({properties_sql}) AS {_snapshot_query_sql(files_table, snapshot)}"
    )
    for batch in batched(
        sorted(removed_paths - added_paths), _PARTITIONS_PER_STATEMENT
    ):
        partition_specs = ", ".join(
            _partition_spec_sql(path, snapshot) for path in batch
        )
        spark.sql(f"ALTER TABLE {files_table} DROP IF EXISTS {partition_specs}")
    return view_name


def register_delta_table(
    table: DeltaTable, catalog: str | None, database: str, name: str
) -> str:
    """Register a Delta table and return its qualified SQL name. This only needs to be called once per table.

    Uses ``catalog`` if it is configured in the session, and the current catalog otherwise.
    """
    spark = table.spark
    schema_name = quote_identifier(sanitize_identifier(database))
    if catalog and spark.conf.get(f"spark.sql.catalog.{catalog}", None):
        schema_name = f"{quote_identifier(catalog)}.{schema_name}"
    qualified_name = f"{schema_name}.{quote_identifier(sanitize_identifier(name))}"
    if not spark.catalog.tableExists(qualified_name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema_name}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} USING delta LOCATION {_quote_literal(table.path)}"
        )
        spark.sql(
            f"ALTER TABLE {qualified_name} SET TBLPROPERTIES ('{CONFIGURED_NAME_PROPERTY}' = {_quote_literal(name)})"
        )
    return qualified_name


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the catalog properties of a table or view, or an empty dict if it does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    return {
        row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    }


def _create_files_table_sql(files_table: str, location: str, snapshot: Snapshot) -> str:
    schema_ddl = snapshot.partitioning.stored_schema().toDDL()
    partition_columns = ", ".join(
        quote_identifier(column) for column in (WRITE_ID_COLUMN, *snapshot.partition_by)
    )
    return (
        f"CREATE TABLE IF NOT EXISTS {files_table} ({schema_ddl}) USING parquet "
        f"PARTITIONED BY ({partition_columns}) LOCATION {_quote_literal(location)}"
    )


def _partition_spec_sql(partition_path: str, snapshot: Snapshot) -> str:
    write_id, partition_values = parse_partition_path(partition_path)
    assignments = ", ".join(
        f"{quote_identifier(column)} = {'null' if value == HIVE_DEFAULT_PARTITION else _quote_literal(value)}"
        for column, value in zip(
            (WRITE_ID_COLUMN, *snapshot.partition_by), (write_id, *partition_values)
        )
    )
    return f"PARTITION ({assignments})"


def _snapshot_query_sql(files_table: str, snapshot: Snapshot) -> str:
    committed_predicate = _committed_predicate_sql(snapshot)
    return " UNION ALL ".join(
        f"SELECT {', '.join(columns)} FROM {files_table} WHERE ({committed_predicate}) AND {predicate}"
        for columns, predicate in snapshot.partitioning.restoring_selects()
    )


def _committed_predicate_sql(snapshot: Snapshot) -> str:
    """Build a partition filter matching the whole writes and individual write partitions in the snapshot."""
    directories = [
        parse_partition_path(directory) for directory in snapshot.directories
    ]
    value_exprs = (
        f"nvl(string({quote_identifier(c)}), {_quote_literal(HIVE_DEFAULT_PARTITION)})"
        for c in snapshot.partition_by
    )
    key_expr = f"concat_ws('|', {', '.join((WRITE_ID_COLUMN, *value_exprs))})"
    write_predicate = _in_predicate_sql(
        WRITE_ID_COLUMN, (write_id for write_id, values in directories if not values)
    )
    partition_predicate = _in_predicate_sql(
        key_expr,
        ("|".join((write_id, *values)) for write_id, values in directories if values),
    )
    return f"{write_predicate} OR {partition_predicate}"


def _in_predicate_sql(expression: str, values: Iterable[str]) -> str:
    literals = ", ".join(_quote_literal(value) for value in values)
    return f"{expression} IN ({literals})" if literals else "false"


def _quote_literal(value: str) -> str:
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", value) + "'"
