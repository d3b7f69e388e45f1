"""Entry point for ``python -m playmart``."""

from playmart.cli import main

raise SystemExit(main())
