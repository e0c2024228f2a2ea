"""CLI entry point for `python -m ratewright` and `spark-submit`."""

import sys

from ratewright.cli import main

if __name__ == "__main__":
    sys.exit(main())
