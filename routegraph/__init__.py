"""Clean, load and analyse airline route networks with PySpark."""

from routegraph.graph import RouteGraph
from routegraph.session import build_session

__all__ = ["RouteGraph", "build_session"]
