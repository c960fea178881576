"""CLI entry point. Run with ``python -m lotbook``, or pass this file to ``spark-submit``."""

from lotbook.cli import main

if __name__ == "__main__":
    main()
