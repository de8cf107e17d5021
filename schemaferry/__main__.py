"""CLI entry point for ``python -m schemaferry`` and ``spark-submit``."""

from schemaferry.cli import main

if __name__ == "__main__":
    main()
