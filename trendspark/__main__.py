"""Entry point for ``python -m trendspark`` and for ``spark-submit``."""

import sys

from trendspark.cli import main

if __name__ == "__main__":
    sys.exit(main())
