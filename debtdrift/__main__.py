"""CLI entry point: run ``python -m debtdrift`` or pass this file to ``spark-submit``."""

import sys

from debtdrift.cli import main

sys.exit(main())
