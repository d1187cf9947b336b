"""Monthly sales and finance reporting over a star schema, on Apache Spark."""

from tallystar.model import Star
from tallystar.session import build_session
from tallystar.sources.store import Store
from tallystar.sources.tables import load_star, load_table

__all__ = ["Star", "Store", "build_session", "load_star", "load_table"]
