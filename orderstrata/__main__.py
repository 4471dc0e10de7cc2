"""CLI entry point. Run ``python -m orderstrata`` or pass this file to ``spark-submit``."""

from orderstrata.cli import main

raise SystemExit(main())
