"""Encode partition values as directory names without losing information.

Spark converts an empty partition value to null, and fails on a value that is too long for the file
system. Only path-safe strings are therefore used directly as directory names. Any other string is
replaced by its hash, and the original value is stored in an extra column that is otherwise null.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landfall.functions.columns import named, quote_identifier

WRITE_ID_COLUMN = "lf_write"
VERBATIM_COLUMN = "lf_verbatim"
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition is identified by the encoded values of its partition columns.
PartitionValues = tuple[str, ...]

_PATH_SAFE_PATTERN = r"\A[A-Za-z0-9 _.:/=+@-]{1,60}\z"


class Partitioning:
    """Partition layout of a table with the given schema and partition columns."""

    def __init__(self, schema: StructType, columns: Sequence[str]) -> None:
        self._schema = schema
        self.columns = tuple(columns)
        self._texts = [
            name for name in columns if schema[name].dataType == StringType()
        ]

    def stored_schema(self) -> StructType:
        """Return the physical schema: the columns in the data files and their paths."""
        fields = [
            *self._schema.toNullable(),
            StructField(WRITE_ID_COLUMN, StringType()),
        ]
        if self._texts:
            verbatim_type = StructType(
                [StructField(name, StringType()) for name in self._texts]
            )
            fields.append(StructField(VERBATIM_COLUMN, verbatim_type))
        return StructType(fields)

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Hash unsafe partition values, preserving the originals in ``VERBATIM_COLUMN``."""
        if not self._texts:
            return df
        has_unsafe_value = F.array_contains(
            F.array(*(_is_unsafe_partition_value(name) for name in self._texts)), True
        )
        verbatim = F.when(
            has_unsafe_value, F.struct(*(named(name) for name in self._texts))
        )
        return df.withColumns(
            {VERBATIM_COLUMN: verbatim} | {name: _label(name) for name in self._texts}
        )

    def restoring_selects(self) -> list[tuple[list[str], str]]:
        """Return SQL (select list, filter) pairs whose union decodes stored rows to the table schema.

        Unhashed partitions are read separately so that partition pruning still applies to them.
        """
        select_exprs = [quote_identifier(name) for name in self._schema.names]
        if not self._texts:
            return [(select_exprs, "true")]
        verbatim_exprs = [
            (
                f"{VERBATIM_COLUMN}.{quote_identifier(name)} AS {quote_identifier(name)}"
                if name in self._texts
                else quote_identifier(name)
            )
            for name in self._schema.names
        ]
        is_hashed = " OR ".join(
            f"left({quote_identifier(name)}, 1) <=> '~'" for name in self._texts
        )
        return [
            (select_exprs, f"NOT ({is_hashed})"),
            (verbatim_exprs, f"({is_hashed})"),
        ]

    def folders_of(self, df: DataFrame) -> set[PartitionValues]:
        """Collect the distinct partition values of ``df``, fewer than the paths Spark lists to plan a scan."""
        encoded_cols = (
            _label(name) if name in self._texts else named(name)
            for name in self.columns
        )
        partition_values = F.array(
            *(
                F.coalesce(col.cast("string"), F.lit(HIVE_DEFAULT_PARTITION))
                for col in encoded_cols
            )
        )
        return {
            tuple(row[0]) for row in df.select(partition_values).distinct().collect()
        }


def parse_partition_path(directory: str) -> tuple[str, PartitionValues]:
    """Parse the write ID and encoded partition values from a data directory's relative path."""
    write_id, *values = (
        unquote(segment.partition("=")[2]) for segment in directory.split("/")
    )
    return write_id, tuple(values)


def _is_unsafe_partition_value(name: str) -> Column:
    return ~named(name).rlike(_PATH_SAFE_PATTERN) | (
        named(name) == HIVE_DEFAULT_PARTITION
    )


def _label(name: str) -> Column:
    return F.when(
        _is_unsafe_partition_value(name), F.concat(F.lit("~"), F.sha1(named(name)))
    ).otherwise(named(name))
