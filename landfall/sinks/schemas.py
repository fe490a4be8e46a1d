"""Schema validation and evolution for appends."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from landfall.errors import SchemaMismatch


def schema_after_append(
    table_schema: StructType, incoming_schema: StructType, merge_schema: bool
) -> StructType:
    """Validate ``incoming_schema`` and return the table's schema after the append.

    Without ``merge_schema``, both schemas must have the same columns. With it, new columns are added at
    any nesting level and nullable columns may be omitted. Type changes are never allowed.
    """
    return _merge_types(table_schema, incoming_schema, merge_schema, "")


def _merge_types(
    old: DataType, new: DataType, merge_schema: bool, path: str
) -> DataType:
    match old, new:
        case StructType(), StructType():
            return _merge_struct_fields(old, new, merge_schema, path)
        case ArrayType(), ArrayType():
            return ArrayType(
                _merge_types(old.elementType, new.elementType, merge_schema, path)
            )
        case MapType(), MapType() if old.keyType == new.keyType:
            return MapType(
                old.keyType,
                _merge_types(old.valueType, new.valueType, merge_schema, path),
            )
    if old != new:
        raise SchemaMismatch(
            f"{path} is {old.simpleString()}, not {new.simpleString()}"
        )
    return old


def _merge_struct_fields(
    old: StructType, new: StructType, merge_schema: bool, path: str
) -> StructType:
    prefix = f"{path}." if path else ""
    incoming_fields = {field.name.lower(): field for field in new}
    fields = []
    for field in old:
        data_type = field.dataType
        if matching_field := incoming_fields.pop(field.name.lower(), None):
            data_type = _merge_types(
                data_type, matching_field.dataType, merge_schema, prefix + field.name
            )
        elif not (merge_schema and field.nullable):
            raise SchemaMismatch(f"the rows lack {prefix}{field.name}")
        fields.append(
            StructField(field.name, data_type, field.nullable, field.metadata)
        )
    for field in incoming_fields.values():
        if not merge_schema:
            raise SchemaMismatch(
                f"the table has no {prefix}{field.name}, and merge_schema is off"
            )
        fields.append(StructField(field.name, field.dataType, True, field.metadata))
    return StructType(fields)
