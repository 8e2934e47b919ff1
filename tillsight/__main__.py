"""Entry point for ``python -m tillsight`` and ``spark-submit``."""

from tillsight.cli import main

raise SystemExit(main())
