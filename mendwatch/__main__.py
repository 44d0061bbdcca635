"""CLI entry point, run with `python -m mendwatch` or as the spark-submit application file."""

import sys

from mendwatch.cli import main

sys.exit(main())
