"""Column expressions and small statistics helpers shared by the operators."""

from sparkprep.functions.columns import (
    col,
    numeric_columns,
    string_columns,
    is_numeric_type,
    sql_type_name,
    require_columns,
)
from sparkprep.functions.missing import is_missing, present_value, missing_count
from sparkprep.functions.quantiles import exact_quantiles, exact_quantiles_by

__all__ = [
    "col",
    "numeric_columns",
    "string_columns",
    "is_numeric_type",
    "sql_type_name",
    "require_columns",
    "is_missing",
    "present_value",
    "missing_count",
    "exact_quantiles",
    "exact_quantiles_by",
]
