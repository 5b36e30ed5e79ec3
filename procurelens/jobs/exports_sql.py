"""DuckDB reference query for the SQL export job."""

from procurelens.plans.disruptions_sql import DISRUPTION_IMPACT_SQL
from procurelens.plans.inventory_sql import (
    INVENTORY_BOTTLENECKS_SQL,
    INVENTORY_KPIS_SQL,
    PLANT_INVENTORY_HEALTH_SQL,
)
from procurelens.plans.suppliers_sql import (
    RISK_BAND_OVERVIEW_SQL,
    SUPPLIER_LATE_RANKING_SQL,
)

EXPORT_SQL_ANALYSIS_SQL = f"""
SELECT 'supplier_late_ranking' AS export_name, supplier_name AS label, late_pct AS measure
FROM ({SUPPLIER_LATE_RANKING_SQL})
UNION ALL SELECT 'risk_band_overview', risk_band, total_loss_musd FROM ({RISK_BAND_OVERVIEW_SQL})
UNION ALL SELECT 'inventory_bottlenecks', plant_name, days_of_stock FROM ({INVENTORY_BOTTLENECKS_SQL})
UNION ALL SELECT 'disruption_impact', disruption_type, loss_musd FROM ({DISRUPTION_IMPACT_SQL})
UNION ALL SELECT 'plant_inventory_health', plant_name, below_reorder FROM ({PLANT_INVENTORY_HEALTH_SQL})
UNION ALL SELECT 'inventory_kpis', figure, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM ({INVENTORY_KPIS_SQL})) UNPIVOT INCLUDE NULLS (value FOR figure IN (COLUMNS(*)))"""
