"""jewelcase: a music-CD catalog engine on Apache Spark.

The catalog is three tables (``cd``, ``disc``, ``track``). The package loads
product-search XML pages into them, checks them against the catalog's key,
type and range rules, reports on them (listing, CD detail, price statistics)
and applies bulk price changes and cascading deletes. Every job is a set of
DataFrame operations; nothing is collected to the driver.
"""

from jewelcase.catalog import Catalog, CatalogStore

__all__ = ["Catalog", "CatalogStore"]
