"""CLI entry point: run `python -m flightbook`, or pass this file to spark-submit."""

import sys

from flightbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
