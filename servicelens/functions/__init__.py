"""Column expressions shared by all jobs."""

from servicelens.functions import columns
from servicelens.functions.columns import __all__ as _names

globals().update({name: getattr(columns, name) for name in _names})
__all__ = list(_names)
