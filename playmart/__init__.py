"""A music analytics warehouse on PySpark.

Layers, from lowest to highest:

- ``functions``: column expressions.
- ``operators``: DataFrame transformations.
- ``sources``: readers, writers and persisted tables.
- ``jobs`` and ``streaming``: jobs that persist state in an output directory.
- ``plans``: named queries over a directory of input tables, also exposed through the CLI.
"""

from playmart.session import build_session, prepare

__all__ = ["build_session", "prepare"]
