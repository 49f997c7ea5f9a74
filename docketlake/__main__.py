"""CLI entry point for ``python -m docketlake`` and ``spark-submit``."""

import sys

from docketlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
