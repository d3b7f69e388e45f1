"""Entry point for ``python -m playmart.llm``, with one command per corpus query."""

from playmart.cli import main
from playmart.llm.queries import QUERIES

raise SystemExit(main(queries=QUERIES))
