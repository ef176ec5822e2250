"""CLI entry point for ``python -m wristflow`` and ``spark-submit``."""

from wristflow.cli import main

if __name__ == "__main__":
    main()
