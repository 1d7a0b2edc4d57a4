"""CLI entry point for ``python -m railhouse`` and spark-submit."""

import sys

from railhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
