"""CLI entry point. Run ``python -m rostersift``, or pass this file to ``spark-submit``."""

import sys

from rostersift.cli import main

if __name__ == "__main__":
    sys.exit(main())
