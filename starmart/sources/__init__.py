"""Inputs and the on-disk table store."""

from starmart.sources.inputs import read_input
from starmart.sources.store import SchemaMismatch, TableStore

__all__ = ["SchemaMismatch", "TableStore", "read_input"]
