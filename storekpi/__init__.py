"""Store KPI reports, audits, analyses and live tables for a restaurant chain, built on PySpark."""

from storekpi.rules import Rules
from storekpi.session import build_session
from storekpi.sources.schemas import SchemaError
from storekpi.sources.warehouse import Warehouse

__all__ = ["Rules", "SchemaError", "Warehouse", "build_session"]
