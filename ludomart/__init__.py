"""A layered PySpark data warehouse for a shop that sells digital games."""

from ludomart.session import build_session
from ludomart.shop import Shop, open_shop
from ludomart.sources.exports import Export
from ludomart.sources.warehouse import Warehouse

__all__ = ["Export", "Shop", "Warehouse", "build_session", "open_shop"]
