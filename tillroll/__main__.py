"""CLI entry point for ``python -m tillroll`` and ``spark-submit``."""

import sys

from tillroll.cli import main

sys.exit(main())
