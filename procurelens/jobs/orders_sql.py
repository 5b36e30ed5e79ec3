"""DuckDB reference query for the order merge job."""

MERGE_ORDER_UPDATES_SQL = """
WITH winners AS (SELECT DISTINCT ON (po_id) * FROM order_updates ORDER BY extracted_at DESC, update_id DESC)
SELECT * EXCLUDE (update_id, extracted_at), update_id,
       if(po_id IN (SELECT po_id FROM fact_purchase_orders), 'updated', 'inserted') AS change_kind
FROM winners
UNION ALL
SELECT DISTINCT *, NULL, 'kept' FROM fact_purchase_orders WHERE po_id NOT IN (SELECT po_id FROM winners)"""
