"""Reporting, audit and analytics on Spark for a flat levy on bank receipts."""

from levybook.rules import Rules
from levybook.session import build_session
from levybook.sources.bank import Bank

__all__ = ["Bank", "Rules", "build_session"]
