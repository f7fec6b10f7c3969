"""Entry point for `python -m forgelake` and for spark-submit."""

import sys

from forgelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
