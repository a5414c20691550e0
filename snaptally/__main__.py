"""CLI entry point for ``python -m snaptally`` and spark-submit."""

from snaptally.cli import main

if __name__ == "__main__":
    main()
