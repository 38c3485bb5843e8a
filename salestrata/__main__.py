"""Entry point for ``python -m salestrata`` and ``spark-submit``."""

import sys

from salestrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
