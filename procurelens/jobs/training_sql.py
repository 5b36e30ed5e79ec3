"""DuckDB SQL equivalent of the feature matrix summary."""

from procurelens.ml.encoding import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from procurelens.plans.features_sql import ORDER_FEATURES_CTES

_NUMERIC_SELECTS = [
    f"SELECT {feature_index} AS block, '{name}' AS feature_name, coalesce({name}, 0)::DOUBLE AS value, is_late FROM features"
    for feature_index, name in enumerate(NUMERIC_FEATURES)
]
_ONE_HOT_SELECTS = [
    f"""SELECT {feature_index}, '{name}_' || level, ({name} IS NOT DISTINCT FROM level)::DOUBLE, is_late
        FROM features JOIN (SELECT DISTINCT {name} AS level FROM features) ON level IS NOT NULL"""
    for feature_index, name in enumerate(
        CATEGORICAL_FEATURES, start=len(NUMERIC_FEATURES)
    )
]
_PLACEHOLDER_SELECTS = [
    f"SELECT {feature_index}, '{name}', NULL, NULL"
    for feature_index, name in enumerate(NUMERIC_FEATURES)
]

ORDER_FEATURE_MATRIX_SQL = f"""{ORDER_FEATURES_CTES}
SELECT (row_number() OVER (ORDER BY block, feature_name))::INT AS feature_position, feature_name,
       count(*) FILTER (value <> 0) AS nonzero_rows, avg(value) AS mean_value,
       avg(value) FILTER (is_late = 1) AS mean_when_late
FROM ({" UNION ALL ".join(_NUMERIC_SELECTS + _ONE_HOT_SELECTS + _PLACEHOLDER_SELECTS)}) GROUP BY block, feature_name"""
