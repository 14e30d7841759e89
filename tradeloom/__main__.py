"""CLI entry point. Run with ``python -m tradeloom`` or pass this script to ``spark-submit``."""

import sys

from tradeloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
