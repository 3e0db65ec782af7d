"""Column expression helpers. Each takes Columns or column names and returns a Column."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing existing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*column_names: str) -> Column:
    """Build a predicate that all given columns are non-null. Unlike `dropna`, it supports predicate pushdown."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in column_names))
