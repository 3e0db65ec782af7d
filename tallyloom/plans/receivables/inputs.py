"""Normalize the join keys of the ledger and its invoice lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from tallyloom.functions import all_not_null
from tallyloom.functions.strings import pad_code

INVOICE_KEYS = ("entity", "customer", "invoice", "txn_type")
LINE_INVOICE_KEYS = (
    "account_entity",
    "source_entity",
    "customer",
    "invoice",
    "txn_type",
)
ENTITY_CODE_COLUMNS = ("entity", "account_entity", "source_entity")
ENTITY_CODE_WIDTH = 3


def normalize_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim the key columns and zero-pad entity codes, which often lose their leading zeros in extracts."""
    return df.withColumns(
        {
            key: (
                pad_code(key, ENTITY_CODE_WIDTH)
                if key in ENTITY_CODE_COLUMNS
                else trim(key)
            )
            for key in keys
        }
    )


def filter_intra_entity_lines(
    lines: DataFrame, keys: Sequence[str] = INVOICE_KEYS
) -> DataFrame:
    """Return the lines that can match a ledger invoice: no null join keys, and the same account and source entity."""
    lines = normalize_keys(
        lines.withColumn("entity", col("account_entity")), [*keys, *ENTITY_CODE_COLUMNS]
    )
    return lines.filter(
        (col("account_entity") == col("source_entity")) & all_not_null(*keys)
    )
