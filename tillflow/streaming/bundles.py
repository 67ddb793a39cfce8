"""Group streaming rows into bundles that a join stores and evicts as single state entries.

A stream-stream join looks up, stores and evicts each row individually, which costs far more than
the matching itself. Bundling amortizes that overhead across the rows of a micro-batch.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bundle_rows(
    df: DataFrame, slot_col: str, bucket_col: str, output_col: str
) -> DataFrame:
    """Return one row per micro-batch, slot and bucket, with the other columns in array ``output_col``.

    Each slot's buckets are sharded into one group per core. Sharding does not affect the result.
    """
    keys = [slot_col, bucket_col]
    schema = StructType(list(df.select(*keys).schema)).add(
        output_col, _struct_array_type(df.schema, without=keys)
    )
    shard = F.pmod(bucket_col, F.lit(df.sparkSession.sparkContext.defaultParallelism))

    def bundle_group(group: pa.Table) -> pa.Table:
        return _collect_by_key(group.drop_columns("_share"), keys, output_col)

    return (
        df.withColumn("_share", shard)
        .groupBy(slot_col, "_share")
        .applyInArrow(bundle_group, schema)
    )


def split_by_key(bundle_pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each pair of bundles into one row per common key, holding both sides' rows for that key.

    Each side remains an array, so the output is no larger than the input however many pairs match.
    """
    element_types = {
        field.name: field.dataType.elementType for field in bundle_pairs.schema
    }
    left, right = element_types
    schema = StructType([element_types[left][key] for key in keys])
    for name, element_type in element_types.items():
        schema.add(name, _struct_array_type(element_type, without=keys))
    join_keys = ["_meeting", *keys]

    def split_batches(batches):
        for batch in batches:
            sides = {
                name: _collect_by_key(_explode_bundles(batch[name]), join_keys, name)
                for name in (left, right)
            }
            left_keys, right_keys = (
                _with_row_index(side.select(join_keys), name)
                for name, side in sides.items()
            )
            matched = left_keys.join(
                right_keys, join_keys, join_type="inner", use_threads=False
            )
            columns = {key: matched[key] for key in keys}
            columns |= {
                name: side[name].take(matched[name]) for name, side in sides.items()
            }
            yield from pa.table(columns).to_batches()

    return bundle_pairs.mapInArrow(split_batches, schema)


def _struct_array_type(schema: StructType, without: Sequence[str]) -> ArrayType:
    return ArrayType(
        StructType(
            [field for field in schema if field.name not in without]
        ).toNullable()
    )


def _with_row_index(table: pa.Table, index_col: str) -> pa.Table:
    return table.append_column(index_col, pa.array(np.arange(len(table))))


def _collect_by_key(table: pa.Table, keys: list[str], output_col: str) -> pa.Table:
    indexed = _with_row_index(table.select(keys), "_at")
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_at", "list")])
    indices = groups["_at_list"].combine_chunks()
    values = table.drop_columns(keys).take(indices.values)
    structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in values], values.column_names
    )
    return groups.select(keys).append_column(
        output_col, pa.ListArray.from_arrays(indices.offsets, structs)
    )


def _explode_bundles(bundles: pa.ListArray) -> pa.Table:
    table = pa.Table.from_struct_array(bundles.flatten())
    return table.append_column("_meeting", bundles.value_parent_indices())
