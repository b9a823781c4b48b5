"""CLI entry point for ``python -m isotherm`` and ``spark-submit``."""

import sys

from isotherm.cli import main

if __name__ == "__main__":
    sys.exit(main())
