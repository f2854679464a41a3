"""Connected components and stored intermediate results, as the text operators use them."""

from __future__ import annotations

from ledgerworks.operators.components import connected_components, stored

__all__ = ["connected_components", "stored"]
