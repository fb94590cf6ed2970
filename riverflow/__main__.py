"""CLI entry point for ``python -m riverflow`` and ``spark-submit``."""

from riverflow.cli import main

if __name__ == "__main__":
    main()
