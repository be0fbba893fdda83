"""Column expressions used by the jobs; each takes and returns ``Column``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column name as a SQL identifier, safe with dots, colons or backticks."""
    return "`" + name.replace("`", "``") + "`"


def col_of(name: str) -> Column:
    """Reference a column by its exact name, even one holding dots or colons."""
    return F.col(quoted(name))
