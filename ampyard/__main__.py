"""CLI entry point for `python -m ampyard` and spark-submit."""

import sys

from ampyard.cli import main

sys.exit(main())
