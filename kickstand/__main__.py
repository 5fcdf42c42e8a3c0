"""CLI entry point for ``python -m kickstand`` and ``spark-submit``."""

import sys

from kickstand.cli import main

if __name__ == "__main__":
    sys.exit(main())
