"""CLI entry point for ``python -m gatemeter`` and ``spark-submit``."""

from gatemeter.cli import main

if __name__ == "__main__":
    main()
