"""Supply-chain delivery delay analytics on Spark.

Cleans raw operational exports (suppliers, warehouses, products, inventory,
orders, shipments), repairs delay labels, builds the shipment base and mart,
computes delivery, supplier, warehouse and stock-risk KPIs, reports and
dashboard datasets, merges the shipment change feed (batch and streaming), and
trains and applies a late-delivery classifier with Spark ML.
"""

__version__ = "0.1.0"
