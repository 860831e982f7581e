"""CLI entry point for ``python -m regsift`` and spark-submit."""

import sys

from regsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
