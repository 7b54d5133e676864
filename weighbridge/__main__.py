"""CLI entry point for `python -m weighbridge` and `spark-submit`."""

import sys

from weighbridge.cli import main

if __name__ == "__main__":
    sys.exit(main())
