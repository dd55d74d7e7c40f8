"""Input tables, their schemas and the tables jobs publish."""

from merchantlens.sources.tables import SCHEMAS, TABLES, Lake

__all__ = ["SCHEMAS", "TABLES", "Lake"]
