"""Model-ready features as persistable MLlib stages.

Everything fitted here is learned from the training rows only -- medians for
missing numbers, dummy levels for text columns -- and written out as plain
SQL inside an ``SQLTransformer``, followed by a ``VectorAssembler``.  Both are
JVM stages, so a saved ``PipelineModel`` reloads and scores exactly as fitted,
and scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from sparkprep.functions.quantiles import exact_quantiles
from sparkprep.operators.encoding import fit_dummies

FEATURES = "features"
LABEL = "label"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return repr(value) + "D"
    return str(value)


@dataclass
class FeaturePlan:
    """Fitted feature recipe: imputed numeric columns, then dummy columns."""

    numeric: list[str]
    medians: dict[str, float | None]
    categorical: dict[str, list[str]]
    label: str | None = None
    label_values: list | None = None
    names: list[str] = field(default_factory=list)

    def feature_names(self) -> list[str]:
        if self.names:
            return list(self.names)
        names = list(self.numeric)
        for c, levels in self.categorical.items():
            names += [f"{c}_{lv}" for lv in levels[1:]]
        return names

    def select_sql(self) -> str:
        # Internal columns are numbered: dummy names may differ only in case
        # ('region_North', 'region_NORTH'), which Spark would not tell apart.
        exprs = []
        out = iter(self.input_columns())
        for c in self.numeric:
            med = self.medians.get(c)
            v = f"CAST({quote(c)} AS DOUBLE)"
            v = f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"
            fill = sql_literal(float(med)) if med is not None else "0.0D"
            exprs.append(f"coalesce({v}, {fill}) AS {quote(next(out))}")
        for c, levels in self.categorical.items():
            for lv in levels[1:]:
                exprs.append(f"CAST({quote(c)} <=> {sql_literal(lv)} AS DOUBLE) AS "
                             f"{quote(next(out))}")
        if self.label is not None:
            exprs.append(self.label_sql())
        return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"

    def label_sql(self) -> str:
        """Label as a double: the value itself for numbers, else its class index."""
        y = quote(self.label)
        if self.label_values is None:
            return f"CAST({y} AS DOUBLE) AS {LABEL}"
        cases = " ".join(f"WHEN {y} = {sql_literal(v)} THEN {float(i)}D"
                         for i, v in enumerate(self.label_values))
        return f"CASE {cases} END AS {LABEL}"

    def input_columns(self) -> list[str]:
        return [f"__f{i}" for i in range(len(self.feature_names()))]

    def stages(self) -> list[Transformer]:
        return [SQLTransformer(statement=self.select_sql()),
                VectorAssembler(inputCols=self.input_columns(), outputCol=FEATURES,
                                handleInvalid="keep")]


def fit_feature_plan(train: DataFrame, numeric: list[str], categorical: list[str],
                     label: str | None = None, classification: bool = False,
                     max_levels: int = 1000) -> FeaturePlan:
    """Learn medians and dummy levels from the training rows.

    A text label, or any classification label, is mapped to class indices in
    sorted order of its values; the values are kept to map predictions back.
    """
    medians = exact_quantiles(train, numeric, [0.5]) if numeric else {}
    levels = fit_dummies(train, categorical, max_levels).levels if categorical else {}
    label_values = None
    if label is not None and classification:
        rows = (train.where(train[label].isNotNull()).select(label).distinct()
                     .limit(max_levels + 1).collect())
        if len(rows) > max_levels:
            raise ValueError(f"label {label!r} has more than {max_levels} classes")
        label_values = sorted(r[0] for r in rows)
    return FeaturePlan(numeric=list(numeric), medians={c: medians[c][0] for c in numeric},
                       categorical={c: levels.get(c, []) for c in categorical},
                       label=label, label_values=label_values)
