"""CLI entry point for ``python -m marketsift`` and ``spark-submit``."""

import sys

from marketsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
