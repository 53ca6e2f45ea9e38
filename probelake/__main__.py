"""CLI entry point for ``python -m probelake`` and ``spark-submit``."""

from probelake.cli import main

main()
