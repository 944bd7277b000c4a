"""Decode provider JSON records into landed table rows."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get_json_object,
    map_filter,
    size,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from ledgermill.sources import landed

_OTHER_FIELDS = "other_fields"


@dataclass(frozen=True)
class Decoder:
    """Decodes responses of the given request kinds into rows of a landed table.

    ``key`` is the deduplication key. ``renamed`` maps a column to the provider's field name or
    dotted path wherever the two differ.
    """

    table: landed.LandedTable
    kinds: tuple[str, ...]
    key: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace the JSON ``record`` column with the table columns not already in ``df``."""
        existing_cols = df.drop("record").columns
        mappings = [
            (column, self.renamed.get(column.name, column.name))
            for column in StructType.fromDDL(self.table.schema)
            if column.name not in (*existing_cols, _OTHER_FIELDS)
        ]
        mapped_names = [path.partition(".")[0] for _, path in mappings]
        unmapped_fields = map_filter(
            "_fields", lambda name, _: ~name.isin(mapped_names)
        )
        return df.withColumn(
            "_fields", from_json("record", "map<string, string>")
        ).select(
            *existing_cols,
            *(
                _extract_typed_field(path, column.dataType).alias(column.name)
                for column, path in mappings
            ),
            when(size(unmapped_fields) > 0, to_json(unmapped_fields)).alias(
                _OTHER_FIELDS
            ),
        )


def _extract_typed_field(path: str, data_type: DataType) -> Column:
    """Extract a field as a string and then cast it, as providers quote numbers inconsistently."""
    name, _, nested_path = path.partition(".")
    value = col("_fields")[name]
    if nested_path:
        value = get_json_object(value, f"$.{nested_path}")
    if isinstance(data_type, StructType | ArrayType):
        value = from_json(value, _to_string_schema(data_type))
    return value.try_cast(data_type)


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_string_schema(data_type.elementType))
    if isinstance(data_type, StructType):
        string_schema = StructType()
        for struct_field in data_type:
            string_schema.add(
                struct_field.name, _to_string_schema(struct_field.dataType)
            )
        return string_schema
    return StringType()


BLOCKS = Decoder(landed.HBAR_BLOCKS, kinds=("block",), key=("number",))
BLOCK_TRANSACTIONS = Decoder(
    landed.HBAR_TRANSACTIONS,
    kinds=("block_transactions",),
    key=("consensus_timestamp",),
)
TOKENS = Decoder(
    landed.HBAR_TOKENS, kinds=("token",), key=("modified_timestamp", "token_id")
)
CONTRACTS = Decoder(
    landed.HBAR_CONTRACTS,
    kinds=("contract",),
    key=("timestamp_from", "contract_id"),
    renamed={"timestamp_from": "timestamp.from", "timestamp_to": "timestamp.to"},
)
RESULTS = Decoder(
    landed.HBAR_RESULTS,
    kinds=("result",),
    key=("timestamp",),
    renamed={"from_address": "from", "to_address": "to"},
)
LEDGERS = Decoder(
    landed.XLM_LEDGERS,
    kinds=("ledger", "ledgers"),
    key=("sequence",),
    renamed={"links": "_links"},
)
LEDGER_TRANSACTIONS = Decoder(
    landed.XLM_TRANSACTIONS, ("transactions",), key=("paging_token",)
)
OPERATIONS = Decoder(
    landed.XLM_OPERATIONS,
    kinds=("operations",),
    key=("paging_token",),
    renamed={
        "from_account": "from",
        "to_account": "to",
        "into_account": "into",
        "trust_limit": "limit",
    },
)
TRADES = Decoder(
    landed.XLM_TRADES, kinds=("trades",), key=("fetched_for", "paging_token")
)
