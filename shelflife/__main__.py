"""CLI entry point. Run ``python -m shelflife`` or pass this file to ``spark-submit``."""

import sys

from shelflife.cli import main

if __name__ == "__main__":
    sys.exit(main())
