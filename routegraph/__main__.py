"""CLI entry point for ``python -m routegraph`` and ``spark-submit``."""

import sys

from routegraph.cli import main

if __name__ == "__main__":
    sys.exit(main())
